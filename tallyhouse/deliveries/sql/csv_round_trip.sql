SELECT passenger_id, pclass, nullif(name, '') AS name, nullif(sex, '') AS sex,
       if(isnan(age), NULL, age) AS age, sibsp, parch, nullif(ticket, '') AS ticket,
       if(isnan(fare), NULL, fare) AS fare, nullif(cabin, '') AS cabin,
       nullif(embarked, '') AS embarked
FROM passengers_holdout
