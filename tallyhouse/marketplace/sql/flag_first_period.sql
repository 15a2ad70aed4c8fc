SELECT job_id, user_id,
       date_trunc('month', booked_date)::DATE AS booked_month,
       min(booked_month) OVER customer AS first_month,
       booked_month = first_month AS is_new,
       count(DISTINCT booked_date) OVER customer > 1 AS has_other_date
FROM jobs
WHERE booked_date IS NOT NULL
WINDOW customer AS (PARTITION BY user_id)
