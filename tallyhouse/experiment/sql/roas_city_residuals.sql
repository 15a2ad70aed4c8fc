-- Spend is first cleared of earlier sales, after which each term is a simple regression.
WITH centred AS (
    SELECT *,
           sales_pre - avg(sales_pre) OVER () AS u,
           cost_test - avg(cost_test) OVER () - regr_slope(cost_test, sales_pre) OVER () * u AS v
    FROM {{pre_post_means}} WHERE pre_rows > 0 AND test_rows > 0
)
SELECT gma,
       avg(sales_test) OVER ()
           + regr_slope(sales_test, u) OVER () * u
           + regr_slope(sales_test, v) OVER () * v AS fitted,
       sales_test - fitted AS residual,
       1 / count(*) OVER () + u * u / sum(u * u) OVER () + v * v / sum(v * v) OVER () AS leverage,
       regr_slope(sales_test, v) OVER () * cost_test AS daily_lift
FROM centred
