SELECT count(booked_date) AS users
FROM jobs
WHERE user_id IN (SELECT user_id FROM jobs GROUP BY user_id HAVING count(DISTINCT booked_date) = 1)
