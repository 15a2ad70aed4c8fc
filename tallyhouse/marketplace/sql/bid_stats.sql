SELECT job_id, count(job_id) AS num_bids, round(avg(rev_cents)) / 100 AS avg_payment
FROM bids GROUP BY job_id
