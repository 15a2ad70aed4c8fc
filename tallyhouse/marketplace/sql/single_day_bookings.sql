SELECT job_id, user_id, booked_date FROM jobs job
WHERE booked_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM jobs other
    WHERE other.user_id = job.user_id AND other.booked_date <> job.booked_date
)
