-- Weekly feed KPIs per Monday-to-Sunday week, labelled by its Sunday.
WITH f AS (
    SELECT CAST(time AS DATE) AS d, user_id, action
    FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
)
SELECT CAST(CAST(date_trunc('week', d) AS DATE) + 6 AS DATE) AS week_end,
       count(DISTINCT d) AS active_days,
       count(DISTINCT user_id) AS wau,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM f GROUP BY 1
