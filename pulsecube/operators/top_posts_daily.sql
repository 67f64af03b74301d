-- The ten most viewed posts of each day from ${start} through ${end}
-- (ties: more likes, then lower post id), posts without an id left out.
WITH per_post AS (
    SELECT CAST(time AS DATE) AS event_date,
           post_id,
           count(DISTINCT user_id) AS users,
           count(*) FILTER (WHERE action = 'view') AS views,
           count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND post_id IS NOT NULL
      AND CAST(time AS DATE) BETWEEN ${start} AND ${end}
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY views DESC, likes DESC, post_id) AS rank
    FROM per_post
)
SELECT event_date, rank, post_id, views, likes,
       CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr, users
FROM ranked WHERE rank <= 10
