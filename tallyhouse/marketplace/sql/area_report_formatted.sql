SELECT is_total,
       if(is_total, printf('%24s', 'Total'), area) AS job_area,
       printf('%7s', coalesce(posted::VARCHAR, '')) AS posted_jobs,
       printf('%7s', coalesce(booked::VARCHAR, '')) AS booked_jobs,
       printf('%10s', coalesce(printf('%.2f %%', booking_pct), '')) AS booking_rate
FROM {{booking_rate_by_area}}
