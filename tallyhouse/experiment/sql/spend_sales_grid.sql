WITH placed AS (
    SELECT *,
           20 * (cost - min(cost) OVER ())
               / nullif(max(cost) OVER () - min(cost) OVER (), 0) AS cost_place,
           20 * (sales - min(sales) OVER ())
               / nullif(max(sales) OVER () - min(sales) OVER (), 0) AS sales_place
    FROM {{clicked_pairs}}
)
SELECT least(floor(coalesce(cost_place, 0)), 19)::INT AS cost_bin,
       least(floor(coalesce(sales_place, 0)), 19)::INT AS sales_bin,
       count(*) AS n_rows, avg(cost) AS mean_cost, avg(sales) AS mean_sales
FROM placed GROUP BY ALL
