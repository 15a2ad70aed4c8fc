SELECT monthname(posted_date) AS month_name,
       count(*) AS posted,
       count(booked_date) AS booked,
       (20000 * booked + posted) // (2 * posted) / 100 AS booked_pct,
       count(*) FILTER (booked_date - posted_date <= 5) AS booked_fast,
       (20000 * booked_fast + posted) // (2 * posted) / 100 AS booked_fast_pct,
       row_number() OVER (ORDER BY min(month(posted_date)))::INT AS row_no
FROM jobs GROUP BY month_name HAVING booked_fast > 0
