-- Hourly figures of the day before ${as_of} beside the same hour of the seven days before it.
WITH hours AS (
    SELECT CAST(${as_of} AS DATE) - CAST(d AS INT) AS event_date, h AS hour FROM range(1, 9) a(d), range(24) b(h)
), f AS (
    SELECT CAST(time AS DATE) AS event_date, hour(time) AS hour, count(DISTINCT user_id) AS feed_users,
           count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions GROUP BY ALL
), m AS (
    SELECT CAST(time AS DATE) AS event_date, hour(time) AS hour, count(DISTINCT user_id) AS senders, count(*) AS messages
    FROM message_actions GROUP BY ALL
), wide AS (
    SELECT event_date, hour, coalesce(feed_users, 0) AS feed_users, coalesce(views, 0) AS views,
           coalesce(likes, 0) AS likes, coalesce(senders, 0) AS senders, coalesce(messages, 0) AS messages
    FROM hours LEFT JOIN f USING (event_date, hour) LEFT JOIN m USING (event_date, hour)
), long AS (UNPIVOT wide ON feed_users, views, likes, senders, messages INTO NAME metric VALUE figure
), levels AS (
    SELECT CAST(${as_of} AS DATE) - 1 AS event_date, hour, metric,
           max(figure) FILTER (WHERE event_date = CAST(${as_of} AS DATE) - 1) AS value,
           avg(figure) FILTER (WHERE event_date < CAST(${as_of} AS DATE) - 1) AS expected,
           stddev_samp(figure) FILTER (WHERE event_date < CAST(${as_of} AS DATE) - 1) AS spread
    FROM long GROUP BY hour, metric
)
SELECT event_date, CAST(hour AS INT) AS hour, metric, value, expected, spread,
       abs(value - expected) > 3 * spread + 1e-9 AS alert
FROM levels
