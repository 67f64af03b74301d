-- Activity cube of one day ${day} with country and source (as stored) as dimensions.
WITH f AS (
    SELECT CAST(time AS DATE) AS event_date, action, country, source
    FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND CAST(time AS DATE) = ${day}
), m AS (
    SELECT CAST(time AS DATE) AS event_date, user_id, reciever_id, country, source
    FROM message_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND CAST(time AS DATE) = ${day}
), lf AS (
    SELECT event_date, 'country' AS merged_by, country AS merge_category, action FROM f
    UNION ALL SELECT event_date, 'source', source, action FROM f
), lm AS (
    SELECT event_date, 'country' AS merged_by, country AS merge_category, user_id, reciever_id, country, source FROM m
    UNION ALL SELECT event_date, 'source', source, user_id, reciever_id, country, source FROM m
), cats AS (
    SELECT event_date, merged_by, merge_category FROM lf
    UNION
    SELECT event_date, merged_by, merge_category FROM lm
), fa AS (
    SELECT event_date, merged_by, merge_category,
           count(*) FILTER (WHERE action = 'view') AS views,
           count(*) FILTER (WHERE action = 'like') AS likes
    FROM lf GROUP BY event_date, merged_by, merge_category
), ma AS (
    SELECT event_date, merged_by, merge_category,
           count(reciever_id) AS messages,
           count(DISTINCT CASE WHEN reciever_id IS NOT NULL THEN row(user_id, country, source, reciever_id) END) AS users_sent,
           count(DISTINCT CASE WHEN reciever_id IS NOT NULL THEN row(reciever_id, country, source) END) AS users_recieved
    FROM lm GROUP BY event_date, merged_by, merge_category
)
SELECT c.event_date, c.merged_by, c.merge_category,
       CAST(coalesce(fa.views, 0) AS BIGINT) AS views,
       CAST(coalesce(fa.likes, 0) AS BIGINT) AS likes,
       CAST(coalesce(ma.messages, 0) AS BIGINT) AS messages_recieved,
       CAST(coalesce(ma.messages, 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(ma.users_recieved, 0) AS BIGINT) AS users_recieved,
       CAST(coalesce(ma.users_sent, 0) AS BIGINT) AS users_sent
FROM cats c
LEFT JOIN fa ON fa.event_date = c.event_date AND fa.merged_by = c.merged_by
            AND fa.merge_category IS NOT DISTINCT FROM c.merge_category
LEFT JOIN ma ON ma.event_date = c.event_date AND ma.merged_by = c.merged_by
            AND ma.merge_category IS NOT DISTINCT FROM c.merge_category
