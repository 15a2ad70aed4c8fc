WITH bookings AS {{flag_first_period}}, sizes AS (
    SELECT first_month, count(DISTINCT user_id) AS cohort_size FROM bookings GROUP BY ALL
)
SELECT first_month AS cohort_month,
       date_diff('month', first_month, booked_month)::INT AS months_later,
       count(DISTINCT user_id) AS customers,
       cohort_size,
       (20000 * customers + cohort_size) // (2 * cohort_size) / 100 AS retention_pct
FROM bookings JOIN sizes USING (first_month)
GROUP BY first_month, months_later, cohort_size
