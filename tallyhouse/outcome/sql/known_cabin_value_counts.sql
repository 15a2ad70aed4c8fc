SELECT factor, level, count(*) AS n_rows,
       rank() OVER (PARTITION BY factor ORDER BY n_rows DESC)::INT AS level_rank
FROM (
    UNPIVOT (
        SELECT deck, age_years::VARCHAR AS age_years, age_band FROM {{passenger_factors}}
        WHERE deck <> 'T' AND age IS NOT NULL AND embarked IS NOT NULL
    )
    ON deck, age_years, age_band INTO NAME factor VALUE level
)
GROUP BY factor, level
