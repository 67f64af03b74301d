-- Likes and views per user and labelled segment on day ${day}.
SELECT CAST(time AS DATE) AS event_date, user_id,
       CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS gender,
       CASE WHEN age < 12 THEN 'children' WHEN age < 15 THEN 'younger_adolescence'
            WHEN age < 18 THEN 'older_adolescence' WHEN age < 45 THEN 'adult'
            WHEN age < 60 THEN 'middle-aged' WHEN age < 75 THEN 'elderly'
            ELSE 'old aged' END AS age,
       os,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views
FROM feed_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL AND CAST(time AS DATE) = ${day}
GROUP BY 1, 2, 3, 4, 5
