WITH daily_sales AS (
    SELECT gma, obs_date, avg(sales) AS sales, count(DISTINCT sales) AS versions
    FROM gma_sales WHERE NOT isnan(sales) GROUP BY ALL
), daily_spend AS (
    SELECT gma, obs_date, avg(cost_clicks) AS cost_clicks, count(DISTINCT cost_clicks) AS versions
    FROM ad_spend WHERE NOT isnan(cost_clicks) GROUP BY ALL
)
SELECT gma, obs_date, gma_group, cost_clicks, sales,
       greatest(daily_sales.versions, daily_spend.versions) > 1 AS is_restated
FROM daily_sales FULL JOIN daily_spend USING (gma, obs_date) LEFT JOIN gma_assignment USING (gma)
WHERE obs_date IS NOT NULL
