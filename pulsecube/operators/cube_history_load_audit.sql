-- Per stored day: rows, distinct rows, slices, repeated slices and conflicting slices.
WITH d AS (
    SELECT event_date, merged_by, merge_category, views, likes, messages_recieved, messages_sent,
           users_recieved, users_sent, count(*) AS n
    FROM activity_cube_history GROUP BY ALL
), s AS (
    SELECT event_date, merged_by, merge_category, sum(n) AS row_count, count(*) AS versions
    FROM d GROUP BY event_date, merged_by, merge_category
)
SELECT event_date, CAST(sum(row_count) AS BIGINT) AS stored_rows, CAST(sum(versions) AS BIGINT) AS distinct_rows,
       count(*) AS slices,
       count(*) FILTER (WHERE row_count > 1) AS repeated_slices,
       count(*) FILTER (WHERE versions > 1) AS conflicting_slices
FROM s GROUP BY event_date
