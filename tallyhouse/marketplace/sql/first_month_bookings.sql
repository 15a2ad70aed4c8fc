SELECT job_id, user_id, booked_date FROM jobs job
WHERE booked_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM jobs earlier
    WHERE earlier.user_id = job.user_id
      AND earlier.booked_date < date_trunc('month', job.booked_date)
)
