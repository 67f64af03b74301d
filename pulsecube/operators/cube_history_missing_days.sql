-- Days between the first and last stored day without any row in the summary history.
WITH b AS (
    SELECT min(event_date) AS lo, max(event_date) AS hi FROM activity_cube_history
), cal AS (
    SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS event_date
    FROM b WHERE lo IS NOT NULL
)
SELECT event_date FROM cal
WHERE event_date NOT IN (SELECT event_date FROM activity_cube_history)
