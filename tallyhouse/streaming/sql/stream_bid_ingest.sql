SELECT file_name,
       count(good.line_id) AS good_rows,
       count(*) - good_rows AS bad_rows,
       sum(rev_cents)::BIGINT AS total_cents
FROM csv_lines LEFT JOIN {{good_bid_records}} good USING (line_id)
WHERE feed = 'bids' AND line_no > 1
GROUP BY file_name
