SELECT job_id, provider_id, rev_cents AS max_cents, count(*) AS top_bids
FROM bids WHERE job_id IS NOT NULL
GROUP BY job_id, provider_id, rev_cents
QUALIFY rev_cents = max(rev_cents) OVER (PARTITION BY job_id)
