WITH offers AS (
    SELECT area, time_hours AS x, rev_cents / 100 AS y
    FROM bids JOIN jobs USING (job_id)
    WHERE rev_cents IS NOT NULL AND NOT isnan(time_hours)
), fits AS (
    SELECT area,
           regr_intercept(y, x) AS base_fee,
           regr_slope(y, x) AS hourly_rate,
           sqrt(greatest(var_pop(y) / var_pop(x) - hourly_rate ^ 2, 0) / (count(*) - 2))
               AS rate_std_error,
           if(min(y) < max(y), corr(y, x) ^ 2, NULL) AS r_squared
    FROM offers GROUP BY area HAVING count(*) > 2 AND min(x) < max(x)
)
SELECT sizes.*, fits.* EXCLUDE area
FROM (SELECT area, count(*) AS num_bids FROM offers GROUP BY area) sizes
LEFT JOIN fits ON sizes.area IS NOT DISTINCT FROM fits.area
