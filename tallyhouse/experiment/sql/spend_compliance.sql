WITH cities AS (
    SELECT gma, gma_group,
           sum(cost_clicks) FILTER (obs_date < DATE '2014-03-02') AS early,
           sum(cost_clicks) FILTER (obs_date >= DATE '2014-03-02') AS during
    FROM (FROM ad_spend WHERE obs_date IS NOT NULL AND NOT isnan(cost_clicks))
    FULL JOIN gma_assignment USING (gma)
    GROUP BY ALL
)
SELECT gma_group, count(*) AS cities,
       count(*) FILTER (early > 0) AS early_cities,
       count(*) FILTER (during > 0) AS advertising_cities,
       coalesce(sum(early), 0) AS early_cost,
       coalesce(sum(during), 0) AS test_cost
FROM cities GROUP BY gma_group
