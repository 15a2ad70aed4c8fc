SELECT bookings, count(*) AS users, count(*) FILTER (days = 1) AS single_day_users
FROM (
    SELECT count(booked_date) AS bookings, count(DISTINCT booked_date) AS days
    FROM jobs GROUP BY user_id
)
GROUP BY bookings
