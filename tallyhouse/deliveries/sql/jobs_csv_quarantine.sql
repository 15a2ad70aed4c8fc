WITH tested AS (
    SELECT line_id, fields,
           CASE WHEN len(fields) <> 5 THEN 'bad_shape'
                WHEN len([
                    day FOR day IN fields[3:4]
                    IF try_cast(day AS DATE)::VARCHAR IS DISTINCT FROM day OR length(day) <> 10
                ]) > 0 THEN 'bad_date'
                WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'missing_id'
           END AS fault
    FROM {{split_lines}} WHERE feed = 'jobs' AND line_no > 1
), judged AS (
    SELECT line_id,
           row_number() OVER (PARTITION BY fault, fields[2] ORDER BY line_id) AS place,
           coalesce(fault, if(place = 1, 'ok', 'repeated_key')) AS status,
           if(status = 'ok', fields, NULL) AS kept
    FROM tested
)
SELECT line_id, status, kept[1] AS user_id, kept[2] AS job_id,
       kept[3]::DATE AS posted_date, kept[4]::DATE AS booked_date, kept[5] AS area
FROM judged
