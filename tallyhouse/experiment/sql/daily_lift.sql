WITH days AS (
    SELECT gma, obs_date, gma_group, avg(sales) AS sold,
           sum(sum(sales)) FILTER (obs_date < DATE '2014-03-02') OVER city
               / sum(count(*)) FILTER (obs_date < DATE '2014-03-02') OVER city AS usual
    FROM gma_sales JOIN gma_assignment USING (gma)
    WHERE obs_date IS NOT NULL AND NOT isnan(sales)
    GROUP BY gma, obs_date, gma_group
    WINDOW city AS (PARTITION BY gma)
)
SELECT obs_date,
       sum(sold) FILTER (gma_group = 0) / nullif(sum(usual) FILTER (gma_group = 0), 0)
           AS control_index,
       sum(sold) FILTER (gma_group = 1) / nullif(sum(usual) FILTER (gma_group = 1), 0)
           AS test_index,
       test_index / nullif(control_index, 0) - 1 AS lift
FROM days WHERE usual IS NOT NULL GROUP BY obs_date
