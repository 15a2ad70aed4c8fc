WITH panel AS {{traced_panel}}, gaps (column_name, missing, unmatched) AS (
    SELECT 'gma', count(*) - count(gma), 0 FROM panel
    UNION ALL
    SELECT 'obs_date', count(*) - count(obs_date), count(*) - count(from_sales OR from_spend)
    FROM panel
    UNION ALL
    SELECT 'gma_group', count(*) - count(gma_group), count(*) - count(from_assignment) FROM panel
    UNION ALL
    SELECT 'ad_clicks', count(*) - count(ad_clicks), count(*) - count(from_spend) FROM panel
    UNION ALL
    SELECT 'cost_clicks', count(*) - count(cost_clicks), count(*) - count(from_spend) FROM panel
    UNION ALL
    SELECT 'sales', count(*) - count(sales), count(*) - count(from_sales) FROM panel
)
SELECT coalesce(gaps.column_name, 'total') AS column_name,
       sum(missing)::BIGINT AS missing,
       sum(unmatched)::BIGINT AS unmatched,
       (SELECT count(*) FROM panel) AS panel_rows
FROM gaps GROUP BY ROLLUP (gaps.column_name)
