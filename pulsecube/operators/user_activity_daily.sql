-- Feed and message measures per user and segment on day ${day}, zero-filled.
WITH f AS (
    SELECT CAST(time AS DATE) AS event_date, user_id,
           CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS g,
           CASE WHEN age < 12 THEN 'children' WHEN age < 15 THEN 'younger_adolescence'
                WHEN age < 18 THEN 'older_adolescence' WHEN age < 45 THEN 'adult'
                WHEN age < 60 THEN 'middle-aged' WHEN age < 75 THEN 'elderly'
                ELSE 'old aged' END AS a,
           os,
           count(*) FILTER (WHERE action = 'view') AS views,
           count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND CAST(time AS DATE) = ${day}
    GROUP BY 1, 2, 3, 4, 5
), m AS (
    SELECT CAST(time AS DATE) AS event_date, user_id, reciever_id,
           CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS g,
           CASE WHEN age < 12 THEN 'children' WHEN age < 15 THEN 'younger_adolescence'
                WHEN age < 18 THEN 'older_adolescence' WHEN age < 45 THEN 'adult'
                WHEN age < 60 THEN 'middle-aged' WHEN age < 75 THEN 'elderly'
                ELSE 'old aged' END AS a,
           os
    FROM message_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND CAST(time AS DATE) = ${day}
), s AS (
    SELECT event_date, user_id, g, a, os,
           count(reciever_id) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
    FROM m GROUP BY 1, 2, 3, 4, 5
), r AS (
    SELECT event_date, reciever_id AS user_id, g, a, os,
           count(*) AS messages_recieved, 1 AS users_recieved
    FROM m WHERE reciever_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5
), msg AS (
    SELECT coalesce(s.event_date, r.event_date) AS event_date,
           coalesce(s.user_id, r.user_id) AS user_id,
           coalesce(s.g, r.g) AS g, coalesce(s.a, r.a) AS a,
           CASE WHEN s.user_id IS NOT NULL THEN s.os ELSE r.os END AS os,
           coalesce(s.messages_sent, 0) AS messages_sent, coalesce(s.users_sent, 0) AS users_sent,
           coalesce(r.messages_recieved, 0) AS messages_recieved, coalesce(r.users_recieved, 0) AS users_recieved
    FROM s FULL OUTER JOIN r
      ON s.event_date = r.event_date AND s.user_id = r.user_id AND s.g = r.g AND s.a = r.a
     AND s.os IS NOT DISTINCT FROM r.os
)
SELECT coalesce(f.event_date, msg.event_date) AS event_date,
       coalesce(f.user_id, msg.user_id) AS user_id,
       coalesce(f.g, msg.g) AS gender,
       coalesce(f.a, msg.a) AS age,
       CASE WHEN f.user_id IS NOT NULL THEN f.os ELSE msg.os END AS os,
       CAST(coalesce(f.views, 0) AS BIGINT) AS views,
       CAST(coalesce(f.likes, 0) AS BIGINT) AS likes,
       CAST(coalesce(msg.messages_recieved, 0) AS BIGINT) AS messages_recieved,
       CAST(coalesce(msg.messages_sent, 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(msg.users_recieved, 0) AS BIGINT) AS users_recieved,
       CAST(coalesce(msg.users_sent, 0) AS BIGINT) AS users_sent
FROM f FULL OUTER JOIN msg
  ON f.event_date = msg.event_date AND f.user_id = msg.user_id AND f.g = msg.g AND f.a = msg.a
 AND f.os IS NOT DISTINCT FROM msg.os
