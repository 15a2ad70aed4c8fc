SELECT area, bid_type,
       count(*) AS num_bids,
       min(rev_cents) AS min_cents,
       quantile_cont(rev_cents::DOUBLE, 0.25) AS q1_cents,
       quantile_cont(rev_cents::DOUBLE, 0.5) AS median_cents,
       quantile_cont(rev_cents::DOUBLE, 0.75) AS q3_cents,
       max(rev_cents) AS max_cents
FROM bids JOIN jobs USING (job_id)
WHERE rev_cents IS NOT NULL
GROUP BY area, bid_type
