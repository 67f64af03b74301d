-- Rows of the raw feed table breaking each rule; repeated_row counts copies after the first.
SELECT 'null_user_id' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS rows FROM feed_actions
UNION ALL SELECT 'null_time', count(*) FILTER (WHERE time IS NULL) FROM feed_actions
UNION ALL SELECT 'unknown_action', count(*) FILTER (WHERE action IS NULL OR action NOT IN ('view', 'like')) FROM feed_actions
UNION ALL SELECT 'null_post_id', count(*) FILTER (WHERE post_id IS NULL) FROM feed_actions
UNION ALL SELECT 'unknown_source', count(*) FILTER (WHERE source IS NULL OR source NOT IN ('ads', 'organic')) FROM feed_actions
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM feed_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions))
