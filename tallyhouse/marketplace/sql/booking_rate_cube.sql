SELECT ['area_channel', 'area', 'channel', 'total'][grouping(area, channel) + 1] AS grain,
       area, channel,
       count(*) AS posted,
       count(booked_date) AS booked,
       (20000 * booked + posted) // (2 * posted) / 100 AS booking_pct
FROM jobs LEFT JOIN categories USING (user_id)
GROUP BY CUBE (area, channel) HAVING posted > 0
