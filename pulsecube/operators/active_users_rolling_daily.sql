-- Per day with activity (a feed row or a sent message): users active that day, in the 7 days
-- and in the 30 days ending that day, and DAU over MAU. WAU (MAU) is null while its window
-- starts before the first day with activity.
WITH active AS (
    SELECT CAST(time AS DATE) AS d, user_id FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
    UNION
    SELECT CAST(time AS DATE) AS d, user_id FROM message_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
), days AS (SELECT DISTINCT d FROM active),
first_day AS (SELECT min(d) AS f FROM active),
counts AS (
    SELECT days.d AS event_date,
           count(DISTINCT a.user_id) FILTER (WHERE a.d = days.d) AS dau,
           count(DISTINCT a.user_id) FILTER (WHERE a.d >= days.d - 6) AS wau,
           count(DISTINCT a.user_id) AS mau
    FROM days JOIN active a ON a.d BETWEEN days.d - 29 AND days.d
    GROUP BY days.d
)
SELECT event_date, dau,
       CASE WHEN event_date - 6 >= f THEN wau END AS wau,
       CASE WHEN event_date - 29 >= f THEN mau END AS mau,
       CASE WHEN event_date - 29 >= f THEN CAST(dau AS DOUBLE) / mau END AS stickiness
FROM counts, first_day
