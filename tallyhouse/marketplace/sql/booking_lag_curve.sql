SELECT DISTINCT month_start, lag_days,
       count(*) OVER (PARTITION BY month_start, lag_days) AS bookings,
       count(lag_days) OVER (PARTITION BY month_start ORDER BY lag_days) AS booked_within,
       count(*) OVER (PARTITION BY month_start) AS posted,
       (20000 * booked_within + posted) // (2 * posted) / 100 AS booked_within_pct
FROM (
    SELECT date_trunc('month', posted_date)::DATE AS month_start,
           (booked_date - posted_date)::INT AS lag_days
    FROM jobs
)
QUALIFY lag_days IS NOT NULL
