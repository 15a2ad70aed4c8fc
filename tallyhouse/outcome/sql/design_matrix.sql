SELECT passenger_id, survived, pclass, alone,
       (sex IS NOT DISTINCT FROM 'female')::INT AS female,
       (age < 15)::INT AS child,
       (age >= 15 AND age < 30)::INT AS twenties,
       (age >= 30 AND age < 40)::INT AS thirties,
       (age >= 50 AND age < 60)::INT AS fifties,
       (age >= 60)::INT AS seniors,
       (cabin LIKE 'B%')::INT AS cabin_b,
       (cabin LIKE 'C%')::INT AS cabin_c,
       (cabin LIKE 'D%')::INT AS cabin_d,
       (cabin LIKE 'E%')::INT AS cabin_e,
       (cabin LIKE 'F%')::INT AS cabin_f,
       (cabin LIKE 'G%')::INT AS cabin_g,
       (embarked = 'C')::INT AS embarked_c,
       (embarked = 'S')::INT AS embarked_s
FROM {{passenger_factors}}
WHERE survived IN (0, 1) AND deck <> 'T' AND COLUMNS(['pclass', 'age', 'embarked']) IS NOT NULL
