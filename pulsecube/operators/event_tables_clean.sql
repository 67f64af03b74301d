-- Both event tables with the most frequent spelling of each category and no repeated rows.
WITH texts AS (
    SELECT 'action' AS category, action AS stored FROM feed_actions
    UNION ALL SELECT 'os', os FROM feed_actions UNION ALL SELECT 'os', os FROM message_actions
    UNION ALL SELECT 'country', country FROM feed_actions UNION ALL SELECT 'country', country FROM message_actions
    UNION ALL SELECT 'source', source FROM feed_actions UNION ALL SELECT 'source', source FROM message_actions
), counted AS (
    SELECT category, trim(nfc_normalize(stored)) AS spelling, count(*) AS n
    FROM texts WHERE stored IS NOT NULL GROUP BY ALL
), best AS (
    SELECT category, lower(spelling) AS alike, nullif(spelling, '') AS spelling FROM counted
    QUALIFY row_number() OVER (PARTITION BY category, lower(spelling) ORDER BY n DESC, spelling) = 1
)
SELECT DISTINCT 'feed_actions' AS table_name, user_id, post_id, CAST(NULL AS BIGINT) AS reciever_id, a.spelling AS action,
       time, gender, age, o.spelling AS os, c.spelling AS country, s.spelling AS source
FROM feed_actions AS f
LEFT JOIN best AS a ON a.category = 'action' AND a.alike = lower(trim(nfc_normalize(f.action)))
LEFT JOIN best AS o ON o.category = 'os' AND o.alike = lower(trim(nfc_normalize(f.os)))
LEFT JOIN best AS c ON c.category = 'country' AND c.alike = lower(trim(nfc_normalize(f.country)))
LEFT JOIN best AS s ON s.category = 'source' AND s.alike = lower(trim(nfc_normalize(f.source)))
UNION ALL
SELECT DISTINCT 'message_actions', user_id, NULL, reciever_id, NULL,
       time, gender, age, o.spelling, c.spelling, s.spelling
FROM message_actions AS m
LEFT JOIN best AS o ON o.category = 'os' AND o.alike = lower(trim(nfc_normalize(m.os)))
LEFT JOIN best AS c ON c.category = 'country' AND c.alike = lower(trim(nfc_normalize(m.country)))
LEFT JOIN best AS s ON s.category = 'source' AND s.alike = lower(trim(nfc_normalize(m.source)))
