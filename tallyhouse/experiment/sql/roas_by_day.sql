WITH pairs AS (
    SELECT *, obs_date < DATE '2014-03-02' AS is_pre FROM {{dated_pairs}}
), days AS (
    SELECT DISTINCT obs_date AS through_date FROM pairs WHERE NOT is_pre
), means AS (
    SELECT through_date, gma,
           avg(sales) FILTER (is_pre) AS p,
           avg(cost_clicks) FILTER (NOT is_pre) AS c,
           avg(sales) FILTER (NOT is_pre) AS y
    FROM days JOIN pairs ON obs_date <= through_date
    GROUP BY ALL HAVING p IS NOT NULL AND y IS NOT NULL
), net_of_earlier_sales AS (
    SELECT through_date, count(*) AS n,
           var_pop(c) - covar_pop(p, c) ^ 2 / var_pop(p) AS cc,
           covar_pop(c, y) - covar_pop(p, c) * covar_pop(p, y) / var_pop(p) AS cy,
           var_pop(y) - covar_pop(p, y) ^ 2 / var_pop(p) AS yy,
           n > 3 AND var_pop(p) > 0 AND cc > 1e-11 * var_pop(c) AS is_fitted
    FROM means GROUP BY through_date
)
SELECT through_date,
       coalesce(n, 0) AS cities,
       if(is_fitted, cy / cc, NULL) AS roas,
       if(is_fitted, sqrt(greatest(yy - cy * cy / cc, 0) / cc / (n - 3)), NULL) AS std_error
FROM days LEFT JOIN net_of_earlier_sales USING (through_date)
