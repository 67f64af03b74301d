-- Daily messages, distinct senders, receivers and pairs, and messages per sender.
SELECT CAST(time AS DATE) AS event_date,
       count(*) AS messages,
       count(DISTINCT user_id) AS senders,
       count(DISTINCT reciever_id) AS receivers,
       count(DISTINCT CASE WHEN reciever_id IS NOT NULL THEN row(user_id, reciever_id) END) AS pairs,
       CAST(count(*) AS DOUBLE) / count(DISTINCT user_id) AS messages_per_sender
FROM message_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL
GROUP BY 1
