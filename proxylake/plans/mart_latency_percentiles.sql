-- Exact latency percentiles per day.
SELECT created_at::DATE::TIMESTAMP AS day,
       count(*) AS total_requests,
       quantile_cont(duration_ms, 0.5) AS p50_duration_ms,
       quantile_cont(duration_ms, 0.95) AS p95_duration_ms,
       quantile_cont(duration_ms, 0.99) AS p99_duration_ms
FROM raw_requests
GROUP BY 1
