SELECT passenger_id, row_number() OVER (ORDER BY passenger_id)::INT AS row_no,
       survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked
FROM {{passenger_factors}} QUALIFY row_no <= 5
