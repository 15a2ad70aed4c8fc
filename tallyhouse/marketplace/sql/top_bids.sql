SELECT job_id, rev_cents / 100 AS max_bid, provider_id
FROM bids
WHERE job_id IS NOT NULL
QUALIFY rev_cents = max(rev_cents) OVER (PARTITION BY job_id)
