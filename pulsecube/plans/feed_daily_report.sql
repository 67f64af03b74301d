-- The morning feed report row for a run on ${as_of} (report day ${day}): always one row.
WITH k AS (
    SELECT count(DISTINCT user_id) AS dau,
           count(*) FILTER (WHERE action = 'view') AS views,
           count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND CAST(time AS DATE) = ${day}
)
SELECT CAST(${day} AS DATE) AS report_day, dau, views, likes,
       CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr,
       'News feed figures for yesterday:' || chr(10) || chr(10)
       || 'DAU: ' || CAST(dau AS VARCHAR) || chr(10)
       || 'Views: ' || CAST(views AS VARCHAR) || chr(10)
       || 'Likes: ' || CAST(likes AS VARCHAR) || chr(10)
       || 'CTR: ' || printf('%.2f', coalesce(CAST(likes AS DOUBLE) / nullif(views, 0), 0.0)) AS text
FROM k
