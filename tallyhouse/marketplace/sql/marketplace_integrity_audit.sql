WITH over_bids AS (
    SELECT count(*) AS checked_rows,
           count(*) - count(job_id) AS bid_without_job_id,
           count(job_id) FILTER (job_id NOT IN (SELECT job_id FROM jobs)) AS bid_on_unknown_job,
           count(*) FILTER (rev_cents <= 0) AS bid_not_positive,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bids)) AS bid_repeated
    FROM bids
), over_jobs AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (user_id NOT IN (SELECT user_id FROM categories))
               AS job_without_category,
           count(booked_date) FILTER (
               job_id NOT IN (SELECT job_id FROM bids WHERE job_id IS NOT NULL)
           ) AS booked_without_bids,
           count(*) FILTER (booked_date < posted_date) AS booked_before_posted,
           count(booked_date) FILTER (posted_date IS NULL) AS booked_without_post_date
    FROM jobs
), over_categories AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (user_id NOT IN (SELECT user_id FROM jobs)) AS user_without_jobs
    FROM categories
), counts AS (
    FROM over_bids UNION ALL BY NAME FROM over_jobs UNION ALL BY NAME FROM over_categories
)
SELECT check_name, violations, checked_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE checked_rows) INTO NAME check_name VALUE violations)
