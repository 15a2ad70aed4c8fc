WITH cities AS (
    SELECT gma, gma_group, avg(sales) AS level
    FROM gma_sales JOIN gma_assignment USING (gma)
    WHERE obs_date < DATE '2014-03-02' AND NOT isnan(sales)
    GROUP BY ALL
)
SELECT count(*) FILTER (gma_group = 0) AS control_cities,
       count(*) FILTER (gma_group = 1) AS test_cities,
       avg(level) FILTER (gma_group = 0) AS control_mean,
       avg(level) FILTER (gma_group = 1) AS test_mean,
       stddev_samp(level) FILTER (gma_group = 0) AS control_sd,
       stddev_samp(level) FILTER (gma_group = 1) AS test_sd,
       (test_mean - control_mean)
           / nullif(sqrt((control_sd ^ 2 + test_sd ^ 2) / 2), 0) AS std_difference,
       (test_mean - control_mean)
           / nullif(sqrt(control_sd ^ 2 / control_cities + test_sd ^ 2 / test_cities), 0) AS t_value
FROM cities
