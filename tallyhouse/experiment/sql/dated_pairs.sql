-- Every pairing of a sale with a cost of the same city and day.
SELECT * FROM gma_sales JOIN ad_spend USING (gma, obs_date)
WHERE NOT isnan(sales) AND NOT isnan(cost_clicks)
