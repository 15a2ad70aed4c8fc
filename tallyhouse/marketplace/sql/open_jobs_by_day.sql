WITH spans AS (
    SELECT posted_date AS opens, if(booked_date < posted_date, posted_date, booked_date) AS closes
    FROM jobs WHERE posted_date IS NOT NULL
), days AS (
    SELECT opens AS day FROM spans UNION SELECT closes FROM spans
)
SELECT day,
       count(*) FILTER (opens = day) AS opened,
       count(*) FILTER (closes = day) AS closed,
       count(*) FILTER (closes IS NULL OR closes > day) AS open_jobs
FROM days JOIN spans ON opens <= day GROUP BY day
