-- Feed KPIs per day, dimension and category from ${start} through ${end}; DAU is exact per category.
WITH f AS (
    SELECT CAST(time AS DATE) AS event_date, user_id, action,
           CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS g,
           CASE WHEN age < 12 THEN 'children' WHEN age < 15 THEN 'younger_adolescence'
                WHEN age < 18 THEN 'older_adolescence' WHEN age < 45 THEN 'adult'
                WHEN age < 60 THEN 'middle-aged' WHEN age < 75 THEN 'elderly'
                ELSE 'old aged' END AS a,
           os
    FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
      AND CAST(time AS DATE) BETWEEN ${start} AND ${end}
), l AS (
    SELECT event_date, 'gender' AS merged_by, g AS merge_category, user_id, action FROM f
    UNION ALL SELECT event_date, 'age', a, user_id, action FROM f
    UNION ALL SELECT event_date, 'os', os, user_id, action FROM f
)
SELECT event_date, merged_by, merge_category,
       count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM l GROUP BY 1, 2, 3
