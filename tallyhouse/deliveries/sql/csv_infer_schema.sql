WITH lines AS (
    SELECT * FROM {{split_lines}} WHERE feed IN ('ad_spend', 'gma_sales', 'passengers')
), headers AS (
    SELECT feed, len(fields) AS width, unnest(fields) AS header,
           generate_subscripts(fields, 1)::INT AS ordinal
    FROM (SELECT feed, arg_min(fields, line_id) AS fields FROM lines WHERE line_no = 1 GROUP BY ALL)
), cells AS (
    SELECT headers.feed, ordinal, header, line_id,
           if(fields[ordinal] IN ('NA', 'NaN'), NULL, fields[ordinal]) AS cell
    FROM headers
    LEFT JOIN lines ON lines.feed = headers.feed AND line_no > 1 AND len(fields) = width
)
SELECT feed, ordinal,
       regexp_replace(lower(coalesce(header, '')), '[^a-z0-9]', '_', 'g') AS column_name,
       CASE WHEN bool_and(regexp_full_match(cell, '[+-]?\d+'))
                 AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'double'
            ELSE 'string' END AS data_type,
       count(cell) AS present,
       count(line_id) - count(cell) AS missing
FROM cells GROUP BY feed, ordinal, header
