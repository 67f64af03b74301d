-- Activity cube of every day with received messages under the receiver's own profile.
WITH versions AS (
    SELECT DISTINCT ON (user_id, valid_from) user_id, valid_from, gender, age, os FROM user_profiles
    ORDER BY user_id, valid_from, gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST
), received AS (
    SELECT CAST(m.time AS DATE) AS d, m.user_id AS sender, reciever_id, v.gender, v.age, v.os
    FROM (FROM message_actions WHERE reciever_id IS NOT NULL) m
    ASOF LEFT JOIN versions v ON m.reciever_id = v.user_id AND CAST(m.time AS DATE) >= v.valid_from
), rows AS (
    SELECT 'feed' AS side, CAST(time AS DATE) AS d, action, NULL AS sender, NULL AS reciever_id, gender, age, os
    FROM feed_actions
    UNION ALL SELECT 'sent', CAST(time AS DATE), NULL, user_id, reciever_id, gender, age, os FROM message_actions
    UNION ALL SELECT 'received', d, NULL, sender, reciever_id, gender, age, os FROM received
), labelled AS (
    SELECT side, d, action, sender, reciever_id, os,
           CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS g,
           CASE WHEN age < 12 THEN 'children' WHEN age < 15 THEN 'younger_adolescence'
                WHEN age < 18 THEN 'older_adolescence' WHEN age < 45 THEN 'adult'
                WHEN age < 60 THEN 'middle-aged' WHEN age < 75 THEN 'elderly'
                ELSE 'old aged' END AS a
    FROM rows
), sliced AS (
    SELECT 'gender' AS merged_by, g AS merge_category, * FROM labelled
    UNION ALL SELECT 'age', a, * FROM labelled
    UNION ALL SELECT 'os', os, * FROM labelled
)
SELECT d AS event_date, merged_by, merge_category,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE side = 'received') AS messages_recieved,
       count(*) FILTER (WHERE side = 'sent' AND reciever_id IS NOT NULL) AS messages_sent,
       count(DISTINCT row(sender, reciever_id)) FILTER (WHERE side = 'received') AS users_recieved,
       count(DISTINCT row(sender, g, a, os, reciever_id))
         FILTER (WHERE side = 'sent' AND reciever_id IS NOT NULL) AS users_sent
FROM sliced GROUP BY ALL
