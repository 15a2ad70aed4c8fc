WITH days AS (
    SELECT DISTINCT user_id, booked_date FROM jobs
), gaps AS (
    SELECT (later.booked_date - max(earlier.booked_date))::INT AS gap_days
    FROM days later
    JOIN days earlier ON earlier.user_id = later.user_id AND earlier.booked_date < later.booked_date
    GROUP BY later.user_id, later.booked_date
)
SELECT gap_days, count(*) AS rebookings,
       (20000 * sum(rebookings) OVER (ORDER BY gap_days) + sum(rebookings) OVER ())
           // (2 * sum(rebookings) OVER ()) / 100 AS within_pct
FROM gaps GROUP BY gap_days
