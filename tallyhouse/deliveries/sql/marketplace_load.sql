WITH RECURSIVE lines AS (
    SELECT *, min(line_id) OVER (PARTITION BY feed, file_name) AS first_line,
           line_id IN (SELECT line_id FROM {{marketplace_delivery_check}}) AS is_faulty
    FROM {{split_lines}} WHERE feed IN ('jobs', 'bids', 'categories')
), keyed AS (
    SELECT *, dense_rank() OVER (ORDER BY first_line) AS place,
           CASE WHEN line_no = 1 OR is_faulty THEN NULL
                WHEN feed = 'jobs' THEN 'job ' || fields[2]
                WHEN feed = 'categories' THEN 'user ' || fields[1] END AS id
    FROM lines
), judged AS MATERIALIZED (
    SELECT *, min(line_id) OVER (PARTITION BY place, id) AS first_of_id,
           is_faulty OR id IS NOT NULL AND line_id > first_of_id AS is_bad
    FROM keyed
), files AS MATERIALIZED (
    SELECT own.place, bool_or(own.is_bad) AS is_damaged, list(DISTINCT other.place) AS rivals
    FROM judged own LEFT JOIN judged other ON own.id = other.id AND other.place < own.place
    GROUP BY own.place
), walk (place, accepted) AS (
    -- File by file, the places of those accepted so far.
    SELECT 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT files.place,
           if(is_damaged OR list_has_any(accepted, rivals), accepted, accepted || [files.place])
    FROM walk JOIN files ON files.place = walk.place + 1
), owners AS (
    SELECT id, place AS owner FROM judged
    WHERE place IN (SELECT unnest(arg_max(accepted, place)) FROM walk)
)
SELECT feed, file_name,
       count(*) FILTER (line_no > 1) AS records,
       count(*) FILTER (is_bad OR owner < place) AS bad_records,
       min(line_no) FILTER (is_bad OR owner < place) AS first_bad_line,
       if(bad_records = 0, records, 0) AS loaded_rows
FROM judged LEFT JOIN owners USING (id)
GROUP BY feed, file_name
