SELECT obs_date,
       count(*) AS n_rows,
       count(DISTINCT gma) AS cities,
       count(DISTINCT gma) FILTER (sales IS NOT NULL) AS cities_with_sales,
       count(DISTINCT gma) FILTER (cost_clicks IS NOT NULL) AS cities_with_cost,
       min(obs_date) OVER () AS first_date,
       max(obs_date) OVER () AS last_date
FROM {{experiment_panel}} GROUP BY obs_date
