-- The points of the scatter plot of cost against sales.
SELECT cost_clicks AS cost, sales FROM {{experiment_panel}}
WHERE ad_clicks > 0 AND cost_clicks IS NOT NULL AND sales IS NOT NULL
