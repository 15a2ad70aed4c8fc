WITH offers AS (
    SELECT *, rev_cents = max(rev_cents) OVER (PARTITION BY job_id) AS is_top FROM bids
)
SELECT provider_id,
       count(*) AS num_bids,
       count(DISTINCT job_id) AS jobs_bid,
       count(DISTINCT job_id) FILTER (booked_date IS NOT NULL) AS jobs_booked,
       count(DISTINCT job_id) FILTER (is_top) AS jobs_top,
       round(avg(rev_cents)) / 100 AS avg_payment
FROM offers LEFT JOIN jobs USING (job_id)
WHERE provider_id IS NOT NULL
GROUP BY provider_id
