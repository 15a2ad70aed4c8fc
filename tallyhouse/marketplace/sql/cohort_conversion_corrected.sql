SELECT date_trunc('month', posted_date)::DATE AS month_start,
       count(*) AS posted,
       count(booked_date) AS booked,
       (20000 * booked + posted) // (2 * posted) / 100 AS booked_pct,
       count(*) FILTER (booked_date - posted_date <= 5) AS booked_fast,
       (20000 * booked_fast + posted) // (2 * posted) / 100 AS booked_fast_pct
FROM jobs WHERE posted_date IS NOT NULL GROUP BY month_start
