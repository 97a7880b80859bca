-- What each hour held when it closed, and what came later.
WITH messages AS (
    SELECT id, feed_seq, date_trunc('hour', created_at) AS hour, received_at >= hour + INTERVAL 3 HOUR AS late
    FROM request_feed WHERE created_at IS NOT NULL
), ids AS (
    SELECT hour, bool_and(late) AS only_late, count(DISTINCT feed_seq) FILTER (late) AS late_messages
    FROM messages GROUP BY hour, id
)
SELECT hour,
       count(*) FILTER (NOT only_late) AS on_time_requests,
       sum(late_messages)::BIGINT AS late_messages,
       count(*) FILTER (only_late) AS missed_requests
FROM ids
GROUP BY hour
