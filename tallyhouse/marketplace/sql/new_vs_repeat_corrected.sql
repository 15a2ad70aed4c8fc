SELECT booked_month AS month_start,
       count(DISTINCT user_id) FILTER (is_new) AS new_customers,
       count(DISTINCT user_id) FILTER (NOT is_new) AS repeat_customers
FROM {{flag_first_period}} GROUP BY ALL
