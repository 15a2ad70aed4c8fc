WITH layouts (feed, names) AS (
    VALUES ('jobs', ['user_id', 'job_id', 'posted_date', 'booked_date', 'area']),
           ('bids', ['job_id', 'provider_id', 'rev_cents', 'time_hours', 'bid_type']),
           ('categories', ['user_id', 'channel'])
), cells AS (
    SELECT *, unnest(if(len(fields) = len(names), names, ['record'])) AS field_name,
           unnest(if(len(fields) = len(names), fields, [NULL])) AS raw_value
    FROM {{split_lines}} JOIN layouts USING (feed) WHERE line_no > 1
)
SELECT line_id, field_name, feed, file_name, line_no,
       CASE WHEN field_name = 'record' THEN 'bad_shape'
            WHEN raw_value IS NULL
                THEN if(feed <> 'bids' AND field_name LIKE '%id', 'missing_id', NULL)
            WHEN field_name LIKE '%date' AND (
                try_cast(raw_value AS DATE)::VARCHAR IS DISTINCT FROM raw_value
                OR length(raw_value) <> 10) THEN 'bad_date'
            WHEN field_name = 'rev_cents' AND (
                NOT regexp_full_match(raw_value, '[+-]?\d+')
                OR try_cast(raw_value AS INT) IS NULL) THEN 'bad_number'
            WHEN field_name = 'time_hours' AND NOT regexp_full_match(
                raw_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') THEN 'bad_number'
       END AS reason,
       raw_value
FROM cells WHERE reason IS NOT NULL
