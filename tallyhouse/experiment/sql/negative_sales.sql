SELECT gma, obs_date, gma_group, cost_clicks, sales FROM {{experiment_panel}} WHERE sales < 0
