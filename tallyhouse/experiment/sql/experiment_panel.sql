SELECT gma, obs_date, gma_group, ad_clicks, cost_clicks, sales FROM {{traced_panel}}
