WITH declared AS (
    SELECT table_name, column_name, ordinal_position::INT AS ordinal,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('passengers_train', 'passengers_holdout')
), passengers AS (
    SELECT 'passengers_train' AS table_name, COLUMNS(*)::VARCHAR FROM passengers_train
    UNION ALL BY NAME
    SELECT 'passengers_holdout' AS table_name, COLUMNS(*)::VARCHAR FROM passengers_holdout
), cells AS (
    FROM passengers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
)
SELECT declared.*,
       count(cells.table_name) AS n_rows,
       count(cell) FILTER (data_type <> 'double' OR cell NOT IN ('nan', '-nan')) AS non_null
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
