SELECT area, provider_id,
       count(DISTINCT job_id) AS jobs_bid,
       rank() OVER (PARTITION BY area ORDER BY jobs_bid DESC)::INT AS provider_rank
FROM bids JOIN jobs USING (job_id)
WHERE area IS NOT NULL AND provider_id IS NOT NULL
GROUP BY area, provider_id
QUALIFY provider_rank <= 3
