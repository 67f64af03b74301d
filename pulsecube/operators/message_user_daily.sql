-- Per user and sender segment on day ${day}: messages sent and distinct
-- recipients, beside messages received (receiver labelled by the sender).
WITH m AS (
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
)
SELECT coalesce(s.event_date, r.event_date) AS event_date,
       coalesce(s.user_id, r.user_id) AS user_id,
       coalesce(s.g, r.g) AS gender,
       coalesce(s.a, r.a) AS age,
       CASE WHEN s.user_id IS NOT NULL THEN s.os ELSE r.os END AS os,
       CAST(coalesce(s.messages_sent, 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(s.users_sent, 0) AS BIGINT) AS users_sent,
       CAST(coalesce(r.messages_recieved, 0) AS BIGINT) AS messages_recieved,
       CAST(coalesce(r.users_recieved, 0) AS BIGINT) AS users_recieved
FROM s FULL OUTER JOIN r
  ON s.event_date = r.event_date AND s.user_id = r.user_id AND s.g = r.g AND s.a = r.a
 AND s.os IS NOT DISTINCT FROM r.os
