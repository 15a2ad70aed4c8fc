SELECT job_id, provider_id, rev_cents,
       count(*) OVER job AS job_bids,
       rank() OVER (job ORDER BY rev_cents DESC) AS price_rank,
       max(rev_cents::BIGINT) OVER job - rev_cents AS below_max_cents
FROM bids
WHERE job_id IS NOT NULL AND rev_cents IS NOT NULL
WINDOW job AS (PARTITION BY job_id)
