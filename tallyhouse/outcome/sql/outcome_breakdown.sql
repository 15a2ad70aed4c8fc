WITH passengers AS (
    SELECT COLUMNS(*)::VARCHAR FROM {{passenger_factors}} WHERE survived IS NOT NULL
), subsets AS (
    SELECT 'all' AS subset, * FROM passengers
    UNION ALL
    SELECT 'known_cabin', * FROM passengers WHERE deck <> 'T'
)
SELECT subset, factor, level, survived::INT AS survived, count(*) AS n_rows
FROM (UNPIVOT subsets ON deck, pclass, sex, alone, age_band, embarked INTO NAME factor VALUE level)
GROUP BY ALL
