WITH facts AS (
    SELECT user_id, job_id, is_booked, avg_cents,
           count(*) FILTER (is_booked) OVER (PARTITION BY user_id) AS bookings
    FROM {{job_facts}}
)
SELECT channel,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (job_id IS NOT NULL) AS posting_users,
       count(DISTINCT user_id) FILTER (bookings >= 1) AS booking_users,
       count(DISTINCT user_id) FILTER (bookings >= 2) AS repeat_users,
       count(*) FILTER (is_booked) AS booked_jobs,
       coalesce(sum(avg_cents / 100) FILTER (is_booked), 0) AS booked_value,
       booked_value / users AS value_per_user
FROM categories LEFT JOIN facts USING (user_id)
GROUP BY channel
