WITH offers AS (
    SELECT *, rev_cents = max(rev_cents) OVER (PARTITION BY job_id) AS is_top FROM bids
)
SELECT jobs.job_id, user_id, area, channel, posted_date,
       booked_date IS NOT NULL AS is_booked,
       (booked_date - posted_date)::INT AS days_to_book,
       count(offers.job_id) AS num_bids,
       count(DISTINCT provider_id) AS providers,
       min(rev_cents) AS min_cents,
       max(rev_cents) AS max_cents,
       avg(rev_cents) AS avg_cents,
       min(provider_id) FILTER (is_top) AS top_provider_id
FROM jobs
LEFT JOIN categories USING (user_id)
LEFT JOIN offers ON offers.job_id = jobs.job_id
GROUP BY ALL
