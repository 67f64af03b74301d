-- Each day's feed KPIs from ${start} through ${end} beside the same weekday a week earlier.
WITH daily AS (
    SELECT CAST(time AS DATE) AS event_date,
           CAST(count(DISTINCT user_id) AS DOUBLE) AS dau,
           CAST(count(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes
    FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
    GROUP BY 1
), k AS (
    SELECT event_date, dau, views, likes, likes / nullif(views, 0) AS ctr FROM daily
), l AS (
    SELECT event_date, 'dau' AS metric, dau AS value FROM k
    UNION ALL SELECT event_date, 'views', views FROM k
    UNION ALL SELECT event_date, 'likes', likes FROM k
    UNION ALL SELECT event_date, 'ctr', ctr FROM k
)
SELECT cur.event_date, cur.metric, cur.value, prev.value AS week_ago,
       round_even((cur.value - prev.value) / nullif(prev.value, 0) * 10000.0, 0) / 10000.0 * 100.0 AS pct_change
FROM l AS cur
LEFT JOIN l AS prev ON prev.metric = cur.metric AND prev.event_date = CAST(cur.event_date - 7 AS DATE)
WHERE cur.event_date BETWEEN ${start} AND ${end}
