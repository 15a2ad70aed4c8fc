SELECT num_bids, count(job_id) AS num_jobs FROM {{bid_stats}} GROUP BY num_bids
