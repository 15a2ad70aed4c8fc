SELECT job_id, update_id, user_id, posted_date, booked_date, area,
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY job_id ORDER BY changed_at NULLS FIRST, update_id)
           AS valid_to
FROM (FROM jobs UNION BY NAME FROM job_updates)
