-- Every delivered line with its unquoted fields, or with none if its quoting is broken.
SELECT * EXCLUDE closed,
       CASE WHEN regexp_full_match(closed, '(("([^"]|"")*"|[^",]*),)+') THEN [
           nullif(if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[1:-2]), '')
           FOR field IN regexp_extract_all(closed, '("([^"]|"")*"|[^",]*),')
       ] ELSE [] END AS fields
FROM (SELECT *, regexp_replace(line_text, '\r\z', '') || ',' AS closed FROM csv_lines)
