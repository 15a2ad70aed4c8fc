-- The interval's ends are the roots of (rate - p)^2 = k p (1 - p), with k = z^2 / posted.
SELECT channel, posted, booked, booking_rate,
       (2 * booking_rate + k - root) / (2 + 2 * k) AS ci_low,
       (2 * booking_rate + k + root) / (2 + 2 * k) AS ci_high
FROM (
    SELECT channel, count(*) AS posted, count(booked_date) AS booked,
           booked / posted AS booking_rate,
           1.959963984540054 ^ 2 / posted AS k,
           sqrt(k * k + 4 * k * booking_rate * (1 - booking_rate)) AS root
    FROM jobs JOIN categories USING (user_id) GROUP BY channel
)
