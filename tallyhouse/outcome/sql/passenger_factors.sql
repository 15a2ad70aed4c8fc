-- The training rows with their derived factors, and NaN as null.
SELECT *,
       nullif(left(cabin, 1), '') AS deck,
       coalesce(sibsp = 0 AND parch = 0, false)::INT AS alone,
       floor(age)::BIGINT AS age_years,
       CASE WHEN age < 15 THEN 'Child' WHEN age < 30 THEN 'Twenties' WHEN age < 40 THEN 'Thirties'
            WHEN age < 50 THEN 'Forties' WHEN age < 60 THEN 'Fifties' WHEN age >= 60 THEN 'Seniors'
       END AS age_band
FROM (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM passengers_train
)
