-- Each distinct answer with the latest message it can belong to and the seconds between them.
SELECT a.user_id, a.reciever_id, a.time, max(m.time) AS asked_at,
       CAST(epoch_us(a.time) - epoch_us(max(m.time)) AS DOUBLE) / 1000000 AS wait_seconds
FROM (SELECT DISTINCT user_id, reciever_id, time FROM message_answers) a
LEFT JOIN message_actions m ON m.user_id = a.reciever_id AND m.reciever_id = a.user_id AND m.time <= a.time
GROUP BY a.user_id, a.reciever_id, a.time
