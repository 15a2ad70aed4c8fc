SELECT count(*) AS users FROM (SELECT 1 FROM jobs GROUP BY user_id HAVING count(booked_date) = 1)
