-- The merged panel, with a marker for each source that went into a row.
WITH arms_and_sales AS (
    SELECT *
    FROM (SELECT *, true AS from_assignment FROM gma_assignment)
    FULL JOIN (SELECT *, true AS from_sales FROM gma_sales) USING (gma)
)
SELECT coalesce(sold.gma, spent.gma) AS gma,
       coalesce(sold.obs_date, spent.obs_date) AS obs_date,
       gma_group, ad_clicks,
       if(isnan(cost_clicks), NULL, cost_clicks) AS cost_clicks,
       if(isnan(sales), NULL, sales) AS sales,
       from_assignment, from_sales, from_spend
FROM arms_and_sales sold
FULL JOIN (SELECT *, true AS from_spend FROM ad_spend) spent
    ON sold.gma = spent.gma AND sold.obs_date IS NOT DISTINCT FROM spent.obs_date
