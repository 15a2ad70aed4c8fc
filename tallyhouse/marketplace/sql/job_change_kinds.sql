WITH steps AS (
    SELECT *,
           lag(version) OVER (PARTITION BY job_id ORDER BY valid_from NULLS FIRST, update_id) AS was
    FROM {{job_history}} version
)
SELECT valid_from::DATE AS change_date,
       count(*) AS updates,
       count(*) FILTER (was IS NULL) AS created,
       count(booked_date) FILTER (was.booked_date IS NULL) AS booked,
       count(was.booked_date) FILTER (booked_date IS NULL) AS cancelled,
       count(was) FILTER (area IS DISTINCT FROM was.area) AS moved,
       count(was) FILTER (
           posted_date IS DISTINCT FROM was.posted_date OR booked_date <> was.booked_date
       ) AS redated
FROM steps WHERE update_id IS NOT NULL GROUP BY change_date
