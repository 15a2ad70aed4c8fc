WITH current_jobs AS {{jobs_upsert}}, events AS (
    SELECT posted_date AS day, 'posted_before' AS kind FROM jobs
    UNION ALL SELECT booked_date, 'booked_before' FROM jobs
    UNION ALL SELECT posted_date, 'posted_after' FROM current_jobs
    UNION ALL SELECT booked_date, 'booked_after' FROM current_jobs
)
SELECT date_trunc('month', day)::DATE AS month_start,
       count(*) FILTER (kind = 'posted_before') AS posted_before,
       count(*) FILTER (kind = 'posted_after') AS posted_after,
       count(*) FILTER (kind = 'booked_before') AS booked_before,
       count(*) FILTER (kind = 'booked_after') AS booked_after,
       posted_before <> posted_after OR booked_before <> booked_after AS changed
FROM events WHERE day IS NOT NULL GROUP BY month_start
