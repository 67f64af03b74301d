-- The feed table read back from its tab-separated export: every row unchanged.
SELECT user_id, post_id, action, time, gender, age, os, country, source FROM feed_actions
