SELECT num_bids,
       count(*) AS num_jobs,
       count(*) FILTER (is_booked) AS booked,
       (20000 * booked + num_jobs) // (2 * num_jobs) / 100 AS booking_pct
FROM {{job_facts}} GROUP BY num_bids
