-- Per user on day ${day}: messages sent and received, distinct people written
-- to and distinct people writing, over messages with a known receiver.
WITH m AS (
    SELECT CAST(time AS DATE) AS event_date, user_id, reciever_id
    FROM message_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND reciever_id IS NOT NULL
      AND CAST(time AS DATE) = ${day}
), s AS (
    SELECT event_date, user_id, count(*) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
    FROM m GROUP BY 1, 2
), r AS (
    SELECT event_date, reciever_id AS user_id, count(*) AS messages_recieved,
           count(DISTINCT user_id) AS users_recieved
    FROM m GROUP BY 1, 2
)
SELECT coalesce(s.event_date, r.event_date) AS event_date,
       coalesce(s.user_id, r.user_id) AS user_id,
       CAST(coalesce(s.messages_sent, 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(s.users_sent, 0) AS BIGINT) AS users_sent,
       CAST(coalesce(r.messages_recieved, 0) AS BIGINT) AS messages_recieved,
       CAST(coalesce(r.users_recieved, 0) AS BIGINT) AS users_recieved
FROM s FULL OUTER JOIN r ON s.event_date = r.event_date AND s.user_id = r.user_id
