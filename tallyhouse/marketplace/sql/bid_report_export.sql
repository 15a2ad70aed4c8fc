SELECT job_id,
       count(job_id) AS num_bids,
       printf('%10s', coalesce('$' || round(avg(rev_cents))::BIGINT * 0.01, '')) AS avg_payment,
       row_number() OVER (
           ORDER BY sum(rev_cents) / count(rev_cents) DESC NULLS FIRST, job_id
       ) AS row_no
FROM bids GROUP BY job_id
