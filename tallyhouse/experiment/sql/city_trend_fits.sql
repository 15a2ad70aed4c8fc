WITH days AS (
    SELECT gma, obs_date - DATE '2014-01-01' AS x, sales AS y
    FROM gma_sales WHERE obs_date < DATE '2014-03-02' AND NOT isnan(sales)
), fits AS (
    SELECT gma,
           regr_intercept(y, x) AS intercept,
           regr_slope(y, x) AS slope,
           sqrt(greatest(var_pop(y) / var_pop(x) - slope ^ 2, 0) / (count(*) - 2))
               AS slope_std_error,
           if(min(y) < max(y), corr(y, x) ^ 2, NULL) AS r_squared
    FROM days GROUP BY gma HAVING count(*) > 2 AND min(x) < max(x)
)
SELECT * FROM (SELECT gma, count(*) AS n_rows FROM days GROUP BY gma) LEFT JOIN fits USING (gma)
