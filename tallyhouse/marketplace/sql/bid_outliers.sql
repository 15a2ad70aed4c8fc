SELECT job_id, provider_id, area, bid_type, rev_cents,
       q1 - 3 * (q3 - q1) AS low_fence,
       q3 + 3 * (q3 - q1) AS high_fence
FROM (
    SELECT *, quantile_cont(rev_cents::DOUBLE, 0.25) OVER alike AS q1,
           quantile_cont(rev_cents::DOUBLE, 0.75) OVER alike AS q3
    FROM bids JOIN jobs USING (job_id)
    WINDOW alike AS (PARTITION BY area, bid_type)
)
WHERE rev_cents NOT BETWEEN low_fence AND high_fence
