-- One row per distinct row of the summary history, all nine columns compared.
SELECT DISTINCT event_date, merged_by, merge_category, views, likes, messages_recieved, messages_sent,
       users_recieved, users_sent
FROM activity_cube_history
