WITH months AS (
    SELECT date_trunc('month', obs_date)::DATE AS month_start,
           avg(sales) FILTER (gma_group = 0) AS control_mean,
           avg(sales) FILTER (gma_group = 1) AS test_mean,
           test_mean - control_mean AS arm_gap
    FROM {{experiment_panel}}
    WHERE gma_group IN (0, 1) AND obs_date IS NOT NULL AND sales IS NOT NULL
    GROUP BY month_start
)
SELECT *,
       control_mean - lag(control_mean) OVER in_order AS control_change,
       test_mean - lag(test_mean) OVER in_order AS test_change,
       arm_gap - first_value(arm_gap) OVER in_order AS gap_change
FROM months WINDOW in_order AS (ORDER BY month_start)
