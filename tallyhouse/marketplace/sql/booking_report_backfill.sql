WITH versions AS (
    FROM job_updates UNION ALL BY NAME FROM jobs
), known AS (
    FROM (SELECT DISTINCT arrived_at::DATE AS as_of_date FROM job_updates)
    JOIN versions ON coalesce(arrived_at::DATE <= as_of_date, true)
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, job_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT as_of_date, date_trunc('month', posted_date)::DATE AS month_start,
       count(*) AS posted,
       count(booked_date) AS booked,
       count(*) FILTER (booked_date - posted_date <= 5) AS booked_fast
FROM known WHERE posted_date IS NOT NULL
GROUP BY ALL
