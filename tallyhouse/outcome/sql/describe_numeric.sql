WITH names AS (
    SELECT unnest(['passenger_id', 'survived', 'pclass', 'age', 'sibsp', 'parch', 'fare'])
        AS column_name
), numbers AS (
    UNPIVOT {{passenger_factors}} ON passenger_id, survived, pclass, age, sibsp, parch, fare
    INTO NAME column_name VALUE x
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value
FROM names LEFT JOIN numbers USING (column_name) GROUP BY column_name
