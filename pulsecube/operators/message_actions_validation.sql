-- Rows of the raw message table breaking each rule; repeated_row counts copies after the first.
SELECT 'null_user_id' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS rows FROM message_actions
UNION ALL SELECT 'null_time', count(*) FILTER (WHERE time IS NULL) FROM message_actions
UNION ALL SELECT 'null_reciever_id', count(*) FILTER (WHERE reciever_id IS NULL) FROM message_actions
UNION ALL SELECT 'self_message', count(*) FILTER (WHERE reciever_id = user_id) FROM message_actions
UNION ALL SELECT 'unknown_source', count(*) FILTER (WHERE source IS NULL OR source NOT IN ('ads', 'organic')) FROM message_actions
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM message_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions))
