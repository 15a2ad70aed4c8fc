WITH levels AS (
    SELECT is_training,
           unnest(['pclass', 'sex', 'alone', 'deck', 'embarked', 'age_band']) AS factor,
           unnest([
               pclass::VARCHAR, sex, if(sibsp = 0 AND parch = 0, '1', '0'),
               nullif(left(cabin, 1), ''), embarked,
               CASE WHEN age < 15 THEN 'Child' WHEN age < 30 THEN 'Twenties'
                    WHEN age < 40 THEN 'Thirties' WHEN age < 50 THEN 'Forties'
                    WHEN age < 60 THEN 'Fifties' WHEN NOT isnan(age) THEN 'Seniors' END
           ]) AS level
    FROM (
        SELECT *, true AS is_training FROM passengers_train
        UNION ALL BY NAME
        SELECT *, false AS is_training FROM passengers_holdout
    )
), shares AS (
    SELECT factor,
           count(*) FILTER (is_training) AS old_rows,
           count(*) FILTER (NOT is_training) AS new_rows,
           new_rows / nullif(sum(new_rows) OVER (PARTITION BY factor), 0)
               - old_rows / nullif(sum(old_rows) OVER (PARTITION BY factor), 0) AS shift
    FROM levels WHERE level IS NOT NULL GROUP BY factor, level
)
SELECT factor, count(*) AS levels,
       count(*) FILTER (old_rows = 0) AS unseen_levels,
       sum(if(old_rows = 0, new_rows, 0))::BIGINT AS unseen_rows,
       sum(abs(shift)) / 2 AS distance
FROM shares GROUP BY factor
