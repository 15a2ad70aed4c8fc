SELECT provider_id, count(*) AS num_bids, sum(count(*)) OVER ()::BIGINT AS total_bids
FROM bids WHERE provider_id IS NOT NULL
GROUP BY provider_id
QUALIFY 200 * num_bids >= total_bids
