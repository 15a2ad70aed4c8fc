SELECT obs_date, gma_group, count(*) AS n_rows,
       sum(sales) AS total_sales,
       sum(cost_clicks) AS total_cost,
       coalesce(sum(ad_clicks), 0)::BIGINT AS total_clicks,
       avg(sales) AS mean_sales
FROM {{dated_pairs}} JOIN gma_assignment USING (gma)
WHERE gma_group IN (0, 1)
GROUP BY ALL
