-- Users and actions per weekday and hour on the users' own clocks.
WITH actions AS (
    SELECT user_id, time, 1 AS f, 0 AS m FROM feed_actions
    UNION ALL SELECT user_id, time, 0, 1 FROM message_actions
), versions AS (
    SELECT user_id, valid_from, max(clock_shift) AS clock_shift FROM user_profiles GROUP BY ALL
), shifted AS (
    SELECT a.user_id, f, m, time + to_minutes(coalesce(clock_shift, 0)) AS t
    FROM actions a ASOF LEFT JOIN versions v ON a.user_id = v.user_id AND CAST(a.time AS DATE) >= v.valid_from
)
SELECT CAST(isodow(t) AS INT) AS weekday, CAST(hour(t) AS INT) AS hour, count(DISTINCT user_id) AS users,
       CAST(sum(f) AS BIGINT) AS feed_rows, CAST(sum(m) AS BIGINT) AS messages
FROM shifted GROUP BY ALL
