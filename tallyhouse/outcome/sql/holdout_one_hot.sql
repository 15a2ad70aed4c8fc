WITH levels AS (
    SELECT passenger_id, is_training,
           unnest([1, 2, 3, 4]) AS factor,
           unnest(['male', 'Forties', 'A', 'Q']) AS baseline,
           unnest([
               sex,
               CASE WHEN age < 15 THEN 'Child' WHEN age < 30 THEN 'Twenties'
                    WHEN age < 40 THEN 'Thirties' WHEN age < 50 THEN 'Forties'
                    WHEN age < 60 THEN 'Fifties' WHEN NOT isnan(age) THEN 'Seniors' END,
               nullif(left(cabin, 1), ''),
               embarked
           ]) AS level
    FROM (
        SELECT *, true AS is_training FROM passengers_train
        UNION ALL BY NAME
        SELECT *, false AS is_training FROM passengers_holdout
    )
), seen AS (
    SELECT DISTINCT factor, level FROM levels WHERE is_training AND level IS NOT NULL
), per_factor AS (
    SELECT passenger_id, factor,
           string_agg(if(own.level = seen.level, '1', '0'), '' ORDER BY seen.level)
               FILTER (seen.level <> baseline) AS dummies,
           count(own.level) > 0 AND count(*) FILTER (own.level = seen.level) = 0 AS is_unseen
    FROM levels own LEFT JOIN seen USING (factor)
    WHERE NOT is_training
    GROUP BY passenger_id, factor
)
SELECT passenger_id,
       coalesce(string_agg(dummies, '' ORDER BY factor), '') AS dummies,
       count(*) FILTER (is_unseen)::INT AS unseen
FROM per_factor GROUP BY passenger_id
