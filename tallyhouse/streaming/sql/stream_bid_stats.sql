SELECT job_id, count(*) AS num_bids, count(rev_cents) AS priced_bids,
       round(avg(rev_cents)) / 100 AS avg_payment
FROM bids WHERE job_id IS NOT NULL GROUP BY job_id
