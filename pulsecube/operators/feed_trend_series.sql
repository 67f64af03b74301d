-- The trend chart's four series (dau, ctr, views, likes) in long form; a null CTR keeps its row.
WITH t AS (
    SELECT CAST(time AS DATE) AS event_date,
           CAST(count(DISTINCT user_id) AS DOUBLE) AS dau,
           CAST(count(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes
    FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
      AND CAST(time AS DATE) BETWEEN CAST(${as_of} - 8 AS DATE) AND CAST(${as_of} - 1 AS DATE)
    GROUP BY 1
)
SELECT event_date, 'dau' AS metric, dau AS value FROM t
UNION ALL SELECT event_date, 'ctr', likes / nullif(views, 0) FROM t
UNION ALL SELECT event_date, 'views', views FROM t
UNION ALL SELECT event_date, 'likes', likes FROM t
