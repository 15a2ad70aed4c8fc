WITH lines AS (
    FROM {{split_lines}} WHERE feed IN ('ad_spend', 'gma_sales')
), records AS (
    SELECT line_id, feed,
           len(fields) NOT BETWEEN 1 AND coalesce(len(names), 0) AS malformed,
           [nullif(nullif(fields[list_position(names, name)], 'NA'), 'NaN')
            FOR name IN ['gma', 'date', 'ad.clicks', 'cost.clicks', 'sales']
            IF NOT malformed] AS texts
    FROM lines
    LEFT JOIN (SELECT file_name, fields AS names FROM lines WHERE line_no = 1) USING (file_name)
    WHERE line_no > 1
), typed AS (
    SELECT *,
           [if(regexp_full_match(text, '[+-]?\d+'), try_cast(text AS BIGINT), NULL)
            FOR text IN texts] AS integers,
           [if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL)
            FOR text IN texts] AS decimals,
           if(regexp_full_match(texts[2], '\d{4}-\d\d?-\d\d?') AND texts[2] NOT LIKE '0000%',
              try_cast(texts[2] AS DATE), NULL) AS obs_date
    FROM records
)
SELECT line_id, feed, integers[1] AS gma, obs_date, integers[3] AS ad_clicks,
       decimals[4] AS cost_clicks, decimals[5] AS sales,
       (list_count(texts) - list_count([gma, ad_clicks, cost_clicks, sales])
           - list_count([obs_date]))::INT AS unreadable,
       malformed
FROM typed
