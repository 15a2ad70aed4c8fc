SELECT *, missing / n_rows AS missing_rate,
       missing / nullif(sum(missing) OVER (PARTITION BY column_name), 0) AS share_of_missing
FROM (
    SELECT pclass,
           unnest(['cabin', 'age', 'embarked']) AS column_name,
           count(*) AS n_rows,
           count(*) - unnest([count(cabin), count(age), count(embarked)]) AS missing
    FROM {{passenger_factors}} GROUP BY pclass
)
