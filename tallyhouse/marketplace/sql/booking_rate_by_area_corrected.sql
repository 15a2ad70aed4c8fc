WITH rates AS (
    SELECT grouping(area) = 1 AS is_total, area, count(*) AS posted, count(booked_date) AS booked,
           (20000 * booked + posted) // nullif(2 * posted, 0) / 100 AS booking_pct
    FROM jobs GROUP BY ROLLUP (area)
)
SELECT *, row_number() OVER (ORDER BY is_total, booking_pct DESC, posted, booked, area) AS row_no
FROM rates
