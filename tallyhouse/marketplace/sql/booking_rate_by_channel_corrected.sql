WITH rates AS (
    SELECT grouping(channel) = 1 AS is_total, channel,
           count(*) AS posted, count(booked_date) AS booked,
           (20000 * booked + posted) // nullif(2 * posted, 0) / 100 AS booking_pct
    FROM jobs JOIN categories USING (user_id) GROUP BY ROLLUP (channel)
)
SELECT *, row_number() OVER (ORDER BY is_total, booking_pct DESC, posted, booked, channel) AS row_no
FROM rates
