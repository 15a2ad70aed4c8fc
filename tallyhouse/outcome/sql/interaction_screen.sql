WITH levels AS (
    SELECT passenger_id, survived,
           unnest([1, 2, 3, 4]) AS place,
           unnest(['sex', 'embarked', 'pclass', 'alone']) AS factor,
           unnest([sex, embarked, pclass::VARCHAR, alone::VARCHAR]) AS level
    FROM {{passenger_factors}} WHERE survived IN (0, 1)
), taken AS (
    SELECT a.factor AS factor_a, a.level AS level_a, b.factor AS factor_b, b.level AS level_b,
           a.survived
    FROM levels a JOIN levels b ON a.passenger_id = b.passenger_id AND a.place < b.place
    WHERE a.level IS NOT NULL AND b.level IS NOT NULL
), cells AS (
    SELECT pair.*, taken.level_a = pair.level_a AS has_a, taken.level_b = pair.level_b AS has_b,
           survived, count(*) AS n
    FROM (SELECT DISTINCT factor_a, level_a, factor_b, level_b FROM taken) pair
    JOIN taken USING (factor_a, factor_b)
    GROUP BY ALL
)
SELECT factor_a, level_a, factor_b, level_b,
       sum(n) FILTER (has_a AND has_b)::BIGINT AS n_rows,
       if(count(*) = 8, sum(ln(n) * if(has_a = has_b, 1, -1) * (2 * survived - 1)), NULL)
           AS log_odds_ratio,
       if(count(*) = 8, sqrt(sum(1 / n)), NULL) AS std_error
FROM cells GROUP BY ALL
