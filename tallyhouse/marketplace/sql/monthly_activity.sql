WITH posts AS (
    SELECT month(posted_date) AS number, monthname(posted_date) AS month_name, count(*) AS posted
    FROM jobs GROUP BY ALL
), bookings AS (
    SELECT month(booked_date) AS number, count(*) AS booked FROM jobs GROUP BY ALL
), shown AS (
    SELECT * FROM posts JOIN bookings USING (number)
)
SELECT month_name, posted, booked, row_number() OVER (ORDER BY number)::INT AS row_no
FROM (
    SELECT * FROM shown
    UNION ALL
    SELECT 13, 'Total', sum(posted)::BIGINT, sum(booked)::BIGINT FROM shown
)
