SELECT gma,
       avg(sales) FILTER (is_pre) AS sales_pre,
       avg(sales) FILTER (NOT is_pre) AS sales_test,
       avg(cost_clicks) FILTER (NOT is_pre) AS cost_test,
       count(*) FILTER (is_pre) AS pre_rows,
       count(*) FILTER (NOT is_pre) AS test_rows
FROM (SELECT *, obs_date < DATE '2014-03-02' AS is_pre FROM {{dated_pairs}})
GROUP BY gma
