-- Visits per user: a new one starts after more than 30 minutes without an action.
WITH actions AS (
    SELECT user_id, time, action = 'view' AS is_view, action = 'like' AS is_like, FALSE AS is_message FROM feed_actions
    UNION ALL SELECT user_id, time, FALSE, FALSE, TRUE FROM message_actions
), marked AS (
    SELECT *, coalesce(time - lag(time) OVER (PARTITION BY user_id ORDER BY time) > INTERVAL 30 MINUTE, TRUE) AS begins
    FROM actions
), numbered AS (
    SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY user_id ORDER BY time) AS session
    FROM marked
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       count(*) FILTER (WHERE is_view) AS views,
       count(*) FILTER (WHERE is_like) AS likes,
       count(*) FILTER (WHERE is_message) AS messages,
       count(*) AS actions
FROM numbered GROUP BY user_id, session
