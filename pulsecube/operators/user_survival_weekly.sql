-- Share of users still using the app after a number of weeks (Kaplan-Meier; users active in the latest week are censored).
WITH active AS (
    SELECT user_id, CAST(date_trunc('week', time) AS DATE) AS w FROM feed_actions
    UNION
    SELECT user_id, CAST(date_trunc('week', time) AS DATE) FROM message_actions
), spans AS (
    SELECT (max(w) - min(w)) // 7 AS weeks, max(w) = (SELECT max(w) FROM active) AS still FROM active GROUP BY user_id
), counts AS (
    SELECT weeks, count(*) FILTER (WHERE NOT still) AS lost, count(*) FILTER (WHERE still) AS still_active
    FROM spans GROUP BY weeks
), risk AS (
    SELECT *, CAST(sum(lost + still_active) OVER (ORDER BY weeks DESC) AS BIGINT) AS at_risk FROM counts
)
SELECT weeks, at_risk, lost, still_active, product(1 - lost / at_risk) OVER (ORDER BY weeks) AS survival FROM risk
