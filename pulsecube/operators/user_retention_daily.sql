-- Per day: feed users of the day, how many act in the feed again 1, 7 and 30 days later,
-- and those counts as shares; null where day + k is after the latest feed day.
WITH active AS (
    SELECT DISTINCT CAST(time AS DATE) AS d, user_id FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
), last_day AS (SELECT max(d) AS l FROM active),
counts AS (
    SELECT a.d AS event_date,
           count(*) AS users,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.d = a.d + 1)) AS r1,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.d = a.d + 7)) AS r7,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.d = a.d + 30)) AS r30
    FROM active a GROUP BY a.d
)
SELECT event_date, users,
       CASE WHEN event_date + 1 <= l THEN r1 END AS retained_1d,
       CASE WHEN event_date + 7 <= l THEN r7 END AS retained_7d,
       CASE WHEN event_date + 30 <= l THEN r30 END AS retained_30d,
       CASE WHEN event_date + 1 <= l THEN CAST(r1 AS DOUBLE) / users END AS retention_1d,
       CASE WHEN event_date + 7 <= l THEN CAST(r7 AS DOUBLE) / users END AS retention_7d,
       CASE WHEN event_date + 30 <= l THEN CAST(r30 AS DOUBLE) / users END AS retention_30d
FROM counts, last_day
