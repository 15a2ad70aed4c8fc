SELECT date_trunc('month', posted_date)::DATE AS month_start,
       count(*) AS posted,
       count(DISTINCT user_id) AS customers,
       count(DISTINCT user_id) FILTER (booked_date IS NOT NULL) AS booking_customers
FROM jobs WHERE posted_date IS NOT NULL GROUP BY month_start
