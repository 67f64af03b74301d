-- Activity cube of every day from ${start} through ${end}: per day, dimension
-- (gender label, age band, os as stored) and category, feed and message sums.
WITH f AS (
    SELECT CAST(time AS DATE) AS event_date, action,
           CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS g,
           CASE WHEN age < 12 THEN 'children' WHEN age < 15 THEN 'younger_adolescence'
                WHEN age < 18 THEN 'older_adolescence' WHEN age < 45 THEN 'adult'
                WHEN age < 60 THEN 'middle-aged' WHEN age < 75 THEN 'elderly'
                ELSE 'old aged' END AS a,
           os
    FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
      AND CAST(time AS DATE) BETWEEN ${start} AND ${end}
), m AS (
    SELECT CAST(time AS DATE) AS event_date, user_id, reciever_id,
           CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS g,
           CASE WHEN age < 12 THEN 'children' WHEN age < 15 THEN 'younger_adolescence'
                WHEN age < 18 THEN 'older_adolescence' WHEN age < 45 THEN 'adult'
                WHEN age < 60 THEN 'middle-aged' WHEN age < 75 THEN 'elderly'
                ELSE 'old aged' END AS a,
           os
    FROM message_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
      AND CAST(time AS DATE) BETWEEN ${start} AND ${end}
), lf AS (
    SELECT event_date, 'gender' AS merged_by, g AS merge_category, action FROM f
    UNION ALL SELECT event_date, 'age', a, action FROM f
    UNION ALL SELECT event_date, 'os', os, action FROM f
), lm AS (
    SELECT event_date, 'gender' AS merged_by, g AS merge_category, user_id, reciever_id, g, a, os FROM m
    UNION ALL SELECT event_date, 'age', a, user_id, reciever_id, g, a, os FROM m
    UNION ALL SELECT event_date, 'os', os, user_id, reciever_id, g, a, os FROM m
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
           count(DISTINCT CASE WHEN reciever_id IS NOT NULL THEN row(user_id, g, a, os, reciever_id) END) AS users_sent,
           count(DISTINCT CASE WHEN reciever_id IS NOT NULL THEN row(reciever_id, g, a, os) END) AS users_recieved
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
