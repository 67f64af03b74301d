-- The app report's headline figures for every day from ${start} through ${end}.
WITH rows AS (
    SELECT f.day, CAST(date_trunc('month', f.day) AS DATE) AS month, f.user_id, f.country, f.source,
           f.views, f.likes,
           round_even(CAST(f.likes AS DOUBLE) / nullif(f.views, 0) * 100.0, 0) / 100.0 AS ctr,
           CAST(coalesce(m.messages, 0) AS BIGINT) AS messages,
           CAST(coalesce(m.messages, 0) AS DOUBLE) AS messages_per_user
    FROM (
        SELECT CAST(time AS DATE) AS day, user_id, os, gender, country, source,
               count(*) FILTER (WHERE post_id IS NOT NULL AND action = 'view') AS views,
               count(*) FILTER (WHERE post_id IS NOT NULL AND action = 'like') AS likes
        FROM feed_actions
        WHERE user_id IS NOT NULL AND time IS NOT NULL
          AND CAST(time AS DATE) BETWEEN ${start} AND ${end}
        GROUP BY 1, 2, 3, 4, 5, 6
    ) AS f
    LEFT JOIN (
        SELECT CAST(time AS DATE) AS day, user_id, country, source, count(*) AS messages
        FROM message_actions
        WHERE user_id IS NOT NULL AND time IS NOT NULL
          AND CAST(time AS DATE) BETWEEN ${start} AND ${end}
        GROUP BY 1, 2, 3, 4
    ) AS m ON f.user_id = m.user_id AND f.day = m.day
)
SELECT day, count(*) AS user_rows, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(CAST(round_even(ctr * 100.0, 0) AS BIGINT)) AS DOUBLE) / nullif(count(ctr) * 100, 0) AS mean_ctr,
       CAST(sum(messages) AS BIGINT) AS messages,
       CAST(sum(messages) AS DOUBLE) / count(*) AS messages_per_user
FROM rows GROUP BY day
