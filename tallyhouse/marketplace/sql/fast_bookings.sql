SELECT job_id, user_id, posted_date, booked_date, (booked_date - posted_date)::INT AS days_to_book
FROM jobs WHERE booked_date <= posted_date + 5
