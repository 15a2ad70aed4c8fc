WITH waits AS (
    SELECT area, booked_date IS NOT NULL AS is_booked,
           greatest(coalesce(booked_date, last_day) - posted_date, 0)::INT AS days
    FROM jobs, (SELECT max(greatest(posted_date, booked_date)) AS last_day FROM jobs)
    WHERE posted_date IS NOT NULL
), steps AS (
    SELECT step.area, step.days AS days_open, count(*) AS open_jobs,
           count(*) FILTER (waits.is_booked AND waits.days = step.days) AS bookings
    FROM (SELECT DISTINCT area, days FROM waits WHERE is_booked) AS step
    JOIN waits ON waits.area IS NOT DISTINCT FROM step.area AND waits.days >= step.days
    GROUP BY ALL
)
SELECT *,
       1 - product(1 - bookings / open_jobs) OVER (PARTITION BY area ORDER BY days_open)
           AS chance_booked
FROM steps
