-- Per Monday-to-Sunday week from the first to the last active one: active users by history, and users lost.
WITH active AS (
    SELECT CAST(date_trunc('week', time) AS DATE) + 6 AS w, user_id FROM feed_actions
    UNION
    SELECT CAST(date_trunc('week', time) AS DATE) + 6 AS w, user_id FROM message_actions
), weeks AS (
    SELECT CAST(unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS DATE) AS w FROM active
), firsts AS (SELECT user_id, min(w) AS f FROM active GROUP BY user_id
), flagged AS (
    SELECT a.w, f = a.w AS is_new, EXISTS (FROM active b WHERE b.user_id = a.user_id AND b.w = a.w - 7) AS kept
    FROM active a JOIN firsts USING (user_id)
), lost AS (
    SELECT a.w + 7 AS w, count(*) AS n FROM active a
    WHERE NOT EXISTS (FROM active b WHERE b.user_id = a.user_id AND b.w = a.w + 7) GROUP BY 1
)
SELECT weeks.w AS week_end,
       count(flagged.w) AS active_users,
       count(*) FILTER (WHERE is_new) AS new_users,
       count(*) FILTER (WHERE kept) AS retained_users,
       count(*) FILTER (WHERE NOT is_new AND NOT kept) AS returned_users,
       coalesce(any_value(lost.n), 0) AS lost_users
FROM weeks LEFT JOIN flagged USING (w) LEFT JOIN lost USING (w)
GROUP BY weeks.w
