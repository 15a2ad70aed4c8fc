SELECT count(*) FILTER (gma_group = 0) AS control_cities,
       count(*) FILTER (gma_group = 1) AS test_cities,
       sum(sales_test) FILTER (gma_group = 0)
           / nullif(sum(sales_pre) FILTER (gma_group = 0), 0) AS control_growth,
       sum(sales_test) FILTER (gma_group = 1)
           - control_growth * sum(sales_pre) FILTER (gma_group = 1) AS incremental_sales,
       sum(cost_test) FILTER (gma_group = 1) AS test_spend,
       incremental_sales / nullif(test_spend, 0) AS roas
FROM {{pre_post_means}} JOIN gma_assignment USING (gma)
WHERE pre_rows > 0 AND test_rows > 0
