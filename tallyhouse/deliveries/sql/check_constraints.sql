WITH names AS (
    SELECT unnest(['jobs', 'job_updates', 'categories', 'gma_assignment', 'ad_spend', 'gma_sales'])
        AS table_name
), all_rows (table_name, id, lacks_user, content) AS (
    SELECT 'jobs', job_id, user_id IS NULL, t::VARCHAR FROM jobs t
    UNION ALL SELECT 'job_updates', job_id, user_id IS NULL, t::VARCHAR FROM job_updates t
    UNION ALL SELECT 'categories', user_id, false, t::VARCHAR FROM categories t
    UNION ALL SELECT 'gma_assignment', gma::VARCHAR, false, t::VARCHAR FROM gma_assignment t
    UNION ALL SELECT 'ad_spend', gma || ' ' || obs_date, false, t::VARCHAR FROM ad_spend t
    UNION ALL SELECT 'gma_sales', gma || ' ' || obs_date, false, t::VARCHAR FROM gma_sales t
), compared AS (
    SELECT *, count(*) OVER same_key AS copies, count(DISTINCT content) OVER same_key AS versions
    FROM all_rows WINDOW same_key AS (PARTITION BY table_name, id)
)
SELECT table_name,
       count(content) AS n_rows,
       count(content) FILTER (id IS NULL OR lacks_user) AS null_rows,
       count(DISTINCT id) FILTER (copies > 1) AS repeated_keys,
       count(id) - count(DISTINCT id) AS surplus_rows,
       count(DISTINCT id) FILTER (versions > 1) AS conflicting_keys,
       null_rows = 0 AND repeated_keys = 0 AS passed
FROM names LEFT JOIN compared USING (table_name)
GROUP BY table_name
