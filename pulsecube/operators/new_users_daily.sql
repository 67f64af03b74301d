-- Per day with activity (a feed row or a sent message): active users, users whose first
-- activity in the tables is that day, the others, and the new users' share.
WITH active AS (
    SELECT CAST(time AS DATE) AS d, user_id FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
    UNION
    SELECT CAST(time AS DATE) AS d, user_id FROM message_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
), firsts AS (SELECT user_id, min(d) AS f FROM active GROUP BY user_id)
SELECT a.d AS event_date,
       count(*) AS active_users,
       count(*) FILTER (WHERE a.d = firsts.f) AS new_users,
       count(*) FILTER (WHERE a.d > firsts.f) AS returning_users,
       CAST(count(*) FILTER (WHERE a.d = firsts.f) AS DOUBLE) / count(*) AS new_share
FROM active a JOIN firsts USING (user_id)
GROUP BY a.d
