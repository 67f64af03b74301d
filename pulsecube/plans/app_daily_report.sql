-- The morning app report row for a run on ${as_of}: latest day's figures, shares and text.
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
          AND CAST(time AS DATE) BETWEEN CAST(${as_of} - 15 AS DATE) AND CAST(${as_of} - 1 AS DATE)
        GROUP BY 1, 2, 3, 4, 5, 6
    ) AS f
    LEFT JOIN (
        SELECT CAST(time AS DATE) AS day, user_id, country, source, count(*) AS messages
        FROM message_actions
        WHERE user_id IS NOT NULL AND time IS NOT NULL
          AND CAST(time AS DATE) BETWEEN CAST(${as_of} - 15 AS DATE) AND CAST(${as_of} - 1 AS DATE)
        GROUP BY 1, 2, 3, 4
    ) AS m ON f.user_id = m.user_id AND f.day = m.day
), latest AS (
    SELECT * FROM rows WHERE day = (SELECT max(day) FROM rows)
), h AS (
    SELECT day, count(*) AS user_rows, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
           CAST(sum(CAST(round_even(ctr * 100.0, 0) AS BIGINT)) AS DOUBLE) / nullif(count(ctr) * 100, 0) AS mean_ctr,
           CAST(sum(messages) AS BIGINT) AS messages,
           CAST(sum(messages) AS DOUBLE) / count(*) AS messages_per_user,
           round_even(CAST(count(*) FILTER (WHERE source = 'ads') AS DOUBLE) / count(*) * 10000.0, 0) / 10000.0 AS users_ads,
           round_even(CAST(count(*) FILTER (WHERE source = 'organic') AS DOUBLE) / count(*) * 10000.0, 0) / 10000.0 AS users_organic
    FROM latest GROUP BY day
)
SELECT *,
       repeat('_', 15) || chr(10) || 'App key figures for yesterday:' || chr(10) || chr(10)
       || 'DAU: ' || format('{:,}', user_rows) || chr(10)
       || 'Views: ' || format('{:,}', views) || chr(10)
       || 'Likes: ' || format('{:,}', likes) || chr(10)
       || 'CTR: ' || coalesce(CAST(round_even(mean_ctr * 100.0 * 100.0, 0) / 100.0 AS VARCHAR), 'n/a') || '%' || chr(10)
       || 'Messages (total): ' || CAST(messages AS VARCHAR) || chr(10)
       || 'Messages per user: ' || coalesce(CAST(round_even(messages_per_user * 100.0, 0) / 100.0 AS VARCHAR), 'n/a') || chr(10)
       || repeat('-', 15) || chr(10)
       || 'Organic users: ' || CAST(round_even(users_organic * 100.0 * 100.0, 0) / 100.0 AS VARCHAR) || '%' || chr(10)
       || 'Ads users: ' || CAST(round_even(users_ads * 100.0 * 100.0, 0) / 100.0 AS VARCHAR) || '%' AS text
FROM h
