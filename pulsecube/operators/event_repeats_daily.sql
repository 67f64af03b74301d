-- Per event table and day: stored rows, distinct rows and exact repeats.
WITH f AS (
    SELECT CAST(time AS DATE) AS event_date, count(*) AS stored_rows
    FROM feed_actions WHERE time IS NOT NULL GROUP BY 1
), fd AS (
    SELECT CAST(time AS DATE) AS event_date, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM feed_actions WHERE time IS NOT NULL) GROUP BY 1
), m AS (
    SELECT CAST(time AS DATE) AS event_date, count(*) AS stored_rows
    FROM message_actions WHERE time IS NOT NULL GROUP BY 1
), md AS (
    SELECT CAST(time AS DATE) AS event_date, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM message_actions WHERE time IS NOT NULL) GROUP BY 1
)
SELECT 'feed_actions' AS table_name, f.event_date, f.stored_rows, fd.distinct_rows,
       f.stored_rows - fd.distinct_rows AS repeated_rows
FROM f JOIN fd USING (event_date)
UNION ALL
SELECT 'message_actions', m.event_date, m.stored_rows, md.distinct_rows, m.stored_rows - md.distinct_rows
FROM m JOIN md USING (event_date)
