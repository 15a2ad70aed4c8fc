WITH posts AS (
    SELECT date_trunc('month', posted_date)::DATE AS month_start, count(*) AS n FROM jobs GROUP BY 1
), bookings AS (
    SELECT date_trunc('month', booked_date)::DATE AS month_start, count(*) AS n FROM jobs GROUP BY 1
)
SELECT month_start, coalesce(posts.n, 0) AS posted, coalesce(bookings.n, 0) AS booked
FROM posts FULL JOIN bookings USING (month_start)
WHERE month_start IS NOT NULL
UNION ALL
SELECT NULL, count(posted_date), count(booked_date) FROM jobs
