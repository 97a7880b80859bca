-- The twelve latency buckets of each day and upstream.
WITH bucketed AS (
    SELECT created_at::DATE AS day, upstream, duration_ms,
           unnest([-1, 5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000]) AS lower_ms,
           unnest([5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000, NULL])::BIGINT AS upper_ms
    FROM raw_requests
    WHERE created_at IS NOT NULL AND duration_ms >= 0
)
SELECT day, upstream, upper_ms,
       count(*) FILTER (duration_ms > lower_ms AND (upper_ms IS NULL OR duration_ms <= upper_ms)) AS requests,
       count(*) FILTER (upper_ms IS NULL OR duration_ms <= upper_ms) / count(*) AS cumulative_share
FROM bucketed
GROUP BY ALL
