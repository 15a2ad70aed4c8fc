WITH rates AS (
    SELECT grouping(area) = 1 AS is_total, area,
           nullif(count(*), 0) AS posted,
           nullif(count(booked_date) FILTER (area IS NOT NULL), 0) AS booked,
           (20000 * booked + posted) // (2 * posted) / 100 AS booking_pct
    FROM jobs GROUP BY ROLLUP (area)
)
SELECT *, row_number() OVER (ORDER BY is_total, booking_pct DESC, posted, booked, area) AS row_no
FROM rates
