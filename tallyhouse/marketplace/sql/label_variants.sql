WITH labels AS (
    SELECT 'area' AS factor, area AS level FROM jobs
    UNION ALL
    SELECT 'channel', channel FROM categories
)
SELECT factor, level, count(*) AS n_rows,
       first_value(level) OVER (
           PARTITION BY factor, lower(trim(level, ' ')) ORDER BY n_rows DESC, level
       ) AS usual_level
FROM labels GROUP BY factor, level
QUALIFY level <> usual_level
