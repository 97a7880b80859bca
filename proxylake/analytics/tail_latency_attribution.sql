-- Each upstream's part in the slowest one percent of each day.
WITH ranked AS (
    SELECT created_at::DATE AS day, upstream, duration_ms,
           count(*) OVER (PARTITION BY created_at::DATE ORDER BY duration_ms) AS at_or_below,
           count(*) OVER (PARTITION BY created_at::DATE) AS day_requests
    FROM raw_requests WHERE created_at IS NOT NULL AND duration_ms IS NOT NULL
), thresholds AS (
    SELECT day, min(duration_ms) AS threshold_ms FROM ranked WHERE at_or_below * 100 >= day_requests * 99 GROUP BY day
), counted AS (
    SELECT day, upstream, threshold_ms, day_requests,
           count(*) AS requests,
           count(*) FILTER (duration_ms >= threshold_ms) AS tail_requests
    FROM ranked JOIN thresholds USING (day)
    GROUP BY ALL
)
SELECT day, upstream, threshold_ms, requests, tail_requests,
       tail_requests / sum(tail_requests) OVER (PARTITION BY day) AS tail_share,
       tail_share / (requests / day_requests) AS lift
FROM counted
WHERE tail_requests > 0
