SELECT count(*) AS n_rows, avg(cost) AS mean_cost, avg(sales) AS mean_sales,
       covar_samp(cost, sales) AS covariance,
       if(min(cost) < max(cost) AND min(sales) < max(sales), corr(cost, sales), NULL) AS pearson_r
FROM {{clicked_pairs}}
