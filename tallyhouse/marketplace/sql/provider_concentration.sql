SELECT area, count(*) AS providers, sum(n)::BIGINT AS num_bids,
       max(share) AS top_share, sum(share ^ 2) AS herfindahl_index
FROM (
    SELECT area, count(*) AS n, n / sum(n) OVER (PARTITION BY area) AS share
    FROM bids JOIN jobs USING (job_id) WHERE provider_id IS NOT NULL GROUP BY area, provider_id
)
GROUP BY area
