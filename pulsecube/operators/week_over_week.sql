-- This ISO week to date against the same weekdays of the week before, for a run on ${as_of}.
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
    SELECT max(day) AS l FROM rows
), tagged AS (
    SELECT r.*, CASE
        WHEN r.day BETWEEN CAST(date_trunc('week', latest.l) AS DATE) AND latest.l THEN 'This_week'
        WHEN r.day BETWEEN CAST(date_trunc('week', CAST(latest.l - 7 AS DATE)) AS DATE) AND CAST(latest.l - 7 AS DATE)
            THEN 'Previous_week' END AS period
    FROM rows AS r, latest
), per AS (
    SELECT period,
           CAST(count(*) AS DOUBLE) AS user_rows,
           CAST(sum(views) AS DOUBLE) AS views,
           CAST(sum(likes) AS DOUBLE) AS likes,
           CAST(sum(CAST(round_even(ctr * 100.0, 0) AS BIGINT)) AS DOUBLE) / nullif(count(ctr) * 100, 0) AS mean_ctr,
           sum(messages_per_user) / count(*) AS messages_per_user
    FROM tagged WHERE period IS NOT NULL GROUP BY period
), keys AS (SELECT 1 AS k WHERE EXISTS (SELECT 1 FROM rows)),
grid AS (
    SELECT p.period FROM keys, (VALUES ('Previous_week'), ('This_week')) AS p(period)
), w AS (
    SELECT g.period, w.user_rows, w.views, w.likes, w.mean_ctr, w.messages_per_user
    FROM grid AS g LEFT JOIN per AS w ON w.period = g.period
)
SELECT period, user_rows, views, likes, mean_ctr, messages_per_user FROM w
UNION ALL
SELECT 'Difference', t.user_rows - pv.user_rows, t.views - pv.views, t.likes - pv.likes,
       t.mean_ctr - pv.mean_ctr, t.messages_per_user - pv.messages_per_user
FROM w AS t JOIN w AS pv ON t.period = 'This_week' AND pv.period = 'Previous_week'
