-- Per day: active users of only the feed, only the messenger (as sender), or both.
WITH f AS (
    SELECT DISTINCT CAST(time AS DATE) AS d, user_id FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
), s AS (
    SELECT DISTINCT CAST(time AS DATE) AS d, user_id FROM message_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
)
SELECT coalesce(f.d, s.d) AS event_date,
       count(*) FILTER (WHERE s.user_id IS NULL) AS feed_only,
       count(*) FILTER (WHERE f.user_id IS NULL) AS messenger_only,
       count(*) FILTER (WHERE f.user_id IS NOT NULL AND s.user_id IS NOT NULL) AS both
FROM f FULL OUTER JOIN s ON f.d = s.d AND f.user_id = s.user_id
GROUP BY 1
