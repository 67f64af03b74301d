-- Distinct users, views, likes and CTR per day and post from ${start} through ${end}.
SELECT CAST(time AS DATE) AS event_date,
       post_id,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL
  AND CAST(time AS DATE) BETWEEN ${start} AND ${end}
GROUP BY 1, 2
