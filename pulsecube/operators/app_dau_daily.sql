-- Daily distinct feed users, message senders and users active in either.
WITH f AS (
    SELECT DISTINCT CAST(time AS DATE) AS d, user_id FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
), s AS (
    SELECT DISTINCT CAST(time AS DATE) AS d, user_id FROM message_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
), days AS (SELECT d FROM f UNION SELECT d FROM s)
SELECT days.d AS event_date,
       (SELECT count(*) FROM f WHERE f.d = days.d) AS feed_users,
       (SELECT count(*) FROM s WHERE s.d = days.d) AS senders,
       (SELECT count(*) FROM (SELECT user_id FROM f WHERE f.d = days.d
                              UNION SELECT user_id FROM s WHERE s.d = days.d)) AS active_users
FROM days
