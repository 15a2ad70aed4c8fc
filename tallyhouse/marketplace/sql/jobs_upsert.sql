SELECT job_id, user_id, posted_date, booked_date, area, update_id,
       if(job_id IN (SELECT job_id FROM jobs), 'updated', 'inserted') AS action
FROM job_updates
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, update_id DESC) = 1
UNION ALL
SELECT job_id, user_id, posted_date, booked_date, area, NULL, 'kept'
FROM jobs ANTI JOIN job_updates USING (job_id)
