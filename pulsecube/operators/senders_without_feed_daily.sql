-- Users with message rows as sender and no feed row on the same day, from ${start} through ${end}.
SELECT CAST(m.time AS DATE) AS event_date, m.user_id, count(*) AS messages
FROM message_actions m
WHERE m.user_id IS NOT NULL AND m.time IS NOT NULL
  AND CAST(m.time AS DATE) BETWEEN ${start} AND ${end}
  AND NOT EXISTS (
      SELECT 1 FROM feed_actions f
      WHERE f.user_id = m.user_id AND f.time IS NOT NULL
        AND CAST(f.time AS DATE) = CAST(m.time AS DATE))
GROUP BY 1, 2
