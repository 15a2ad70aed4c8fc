SELECT factor, level, count(*) AS n_rows,
       rank() OVER (PARTITION BY factor ORDER BY n_rows DESC)::INT AS level_rank
FROM (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {{passenger_factors}})
    ON deck, sibsp, parch, embarked, age_years, age_band INTO NAME factor VALUE level
)
GROUP BY factor, level
