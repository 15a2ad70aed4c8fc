-- The delivered bid records whose shape and numbers are right.
SELECT line_id, try_cast(fields[3] AS INT) AS rev_cents
FROM {{split_lines}}
WHERE feed = 'bids' AND line_no > 1 AND len(fields) = 5
  AND (fields[3] IS NULL OR regexp_full_match(fields[3], '[+-]?\d+') AND rev_cents IS NOT NULL)
  AND regexp_full_match(coalesce(fields[4], '0'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
