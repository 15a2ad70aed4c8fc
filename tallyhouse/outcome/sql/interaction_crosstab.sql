SELECT term, coalesce(is_set, false)::INT AS flag,
       count(*) FILTER (survived = 0) AS negatives,
       count(*) FILTER (survived = 1) AS positives,
       avg(survived) AS positive_rate
FROM (
    SELECT survived,
           unnest(['male_c', 'male_s', 'female']) AS term,
           unnest([
               sex = 'male' AND embarked = 'C', sex = 'male' AND embarked = 'S', sex = 'female'
           ]) AS is_set
    FROM passengers_train WHERE survived IN (0, 1) AND embarked IS NOT NULL
)
GROUP BY ALL
