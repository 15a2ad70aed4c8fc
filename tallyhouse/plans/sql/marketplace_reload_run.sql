WITH old_jobs AS (
    SELECT job_id, user_id, posted_date, booked_date, area FROM jobs
), new_jobs AS (
    SELECT job_id, user_id, posted_date, booked_date, area FROM {{jobs_upsert}}
), new_bids AS (
    FROM bids WHERE job_id IN (SELECT job_id FROM new_jobs)
), old_categories AS (
    SELECT user_id, channel FROM categories
), new_categories AS (
    FROM old_categories
    UNION ALL
    SELECT DISTINCT user_id, NULL FROM new_jobs ANTI JOIN categories USING (user_id)
)
SELECT 'jobs' AS table_name,
       (SELECT count(*) FROM old_jobs) AS rows_before,
       (SELECT count(*) FROM new_jobs) AS rows_after,
       (SELECT count(*) FROM (FROM new_jobs EXCEPT ALL FROM old_jobs)) AS added,
       (SELECT count(*) FROM (FROM old_jobs EXCEPT ALL FROM new_jobs)) AS removed
UNION ALL
SELECT 'bids',
       (SELECT count(*) FROM bids),
       (SELECT count(*) FROM new_bids),
       (SELECT count(*) FROM (FROM new_bids EXCEPT ALL FROM bids)),
       (SELECT count(*) FROM (FROM bids EXCEPT ALL FROM new_bids))
UNION ALL
SELECT 'categories',
       (SELECT count(*) FROM old_categories),
       (SELECT count(*) FROM new_categories),
       (SELECT count(*) FROM (FROM new_categories EXCEPT ALL FROM old_categories)),
       (SELECT count(*) FROM (FROM old_categories EXCEPT ALL FROM new_categories))
