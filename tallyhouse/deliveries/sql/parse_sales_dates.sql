SELECT line_id,
       CASE WHEN len(fields) = 3 AND regexp_full_match(fields[2], '\d{4}-\d\d?-\d\d?')
                 AND fields[2] NOT LIKE '0000%'
            THEN try_cast(fields[2] AS DATE) END AS obs_date,
       month(obs_date)::INT AS month_number,
       monthname(obs_date) AS month_name,
       dayname(obs_date) AS weekday_name
FROM {{split_lines}} WHERE feed = 'gma_sales' AND line_no > 1
