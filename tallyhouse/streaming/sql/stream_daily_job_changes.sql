SELECT changed_at::DATE AS change_date,
       count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (booked_date IS NOT NULL) AS booked_updates,
       count(DISTINCT update_id) FILTER (arrived_at > changed_at + INTERVAL 1 HOUR) AS late_updates,
       floor(max(epoch(arrived_at - changed_at)))::BIGINT AS max_delay_seconds
FROM job_updates GROUP BY ALL
