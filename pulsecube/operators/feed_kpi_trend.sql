-- Feed DAU, views, likes and CTR per day over the eight days before ${as_of}.
SELECT CAST(time AS DATE) AS event_date,
       count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL
  AND CAST(time AS DATE) BETWEEN CAST(${as_of} - 8 AS DATE) AND CAST(${as_of} - 1 AS DATE)
GROUP BY 1
