WITH rates AS (
    SELECT grouping(channel) = 1 AS is_total, channel,
           nullif(count(*), 0) AS posted,
           nullif(count(booked_date) FILTER (channel IS NOT NULL), 0) AS booked,
           (20000 * booked + posted) // (2 * posted) / 100 AS booking_pct
    FROM jobs JOIN categories USING (user_id) GROUP BY ROLLUP (channel)
)
SELECT *, row_number() OVER (ORDER BY is_total, booking_pct DESC, posted, booked, channel) AS row_no
FROM rates
