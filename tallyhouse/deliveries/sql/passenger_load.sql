WITH lines AS (
    FROM {{split_lines}} WHERE feed = 'passengers'
), records AS (
    SELECT line_id,
           len(fields) NOT BETWEEN 1 AND coalesce(len(names), 0) AS malformed,
           if(malformed, 0, len(names) - len(fields))::INT AS absent_fields,
           [nullif(nullif(fields[list_position(names, name)], 'NA'), 'NaN')
            FOR name IN ['PassengerId', 'Survived', 'Pclass', 'Name', 'Sex', 'Age',
                         'SibSp', 'Parch', 'Ticket', 'Fare', 'Cabin', 'Embarked']
            IF NOT malformed] AS texts
    FROM lines
    LEFT JOIN (SELECT file_name, fields AS names FROM lines WHERE line_no = 1) USING (file_name)
    WHERE line_no > 1
), spelt AS (
    SELECT *,
           [if(regexp_full_match(text, '[+-]?\d+'), text, NULL) FOR text IN texts] AS digits,
           [if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL)
            FOR text IN texts] AS decimals
    FROM records
), typed AS (
    SELECT line_id, malformed, absent_fields, list_count(texts) AS present,
           try_cast(digits[1] AS BIGINT) AS passenger_id, try_cast(digits[2] AS INT) AS survived,
           try_cast(digits[3] AS INT) AS pclass, texts[4] AS name, texts[5] AS sex,
           decimals[6] AS age, try_cast(digits[7] AS INT) AS sibsp,
           try_cast(digits[8] AS INT) AS parch, texts[9] AS ticket, decimals[10] AS fare,
           texts[11] AS cabin, texts[12] AS embarked
    FROM spelt
)
SELECT line_id,
       CASE WHEN malformed THEN 'malformed'
            WHEN passenger_id IS NULL THEN 'missing_id'
            WHEN line_id > min(line_id) OVER (PARTITION BY passenger_id) THEN 'repeated_key'
            ELSE 'loaded' END AS status,
       passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked,
       absent_fields,
       (present - list_count([passenger_id, survived, pclass, age, sibsp, parch, fare])
                - list_count([name, sex, ticket, cabin, embarked]))::INT AS unreadable
FROM typed
