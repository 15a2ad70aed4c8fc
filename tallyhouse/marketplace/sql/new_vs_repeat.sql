WITH bookings AS (
    SELECT user_id, booked_date,
           EXISTS (
               SELECT 1 FROM jobs earlier
               WHERE earlier.user_id = job.user_id
                 AND month(earlier.booked_date) < month(job.booked_date)
           ) AS is_repeat
    FROM jobs job WHERE booked_date IS NOT NULL
)
SELECT monthname(booked_date) AS month_name,
       count(DISTINCT user_id) FILTER (NOT is_repeat) AS new_customers,
       nullif(count(DISTINCT user_id) FILTER (is_repeat), 0) AS repeat_customers,
       row_number() OVER (ORDER BY min(month(booked_date)))::INT AS row_no
FROM bookings GROUP BY month_name HAVING new_customers > 0
