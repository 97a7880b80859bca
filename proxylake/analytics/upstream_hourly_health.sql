-- Volume, errors and latency per hour and upstream.
SELECT hour, upstream,
       count(*) AS total_requests,
       count(*) / sum(count(*)) OVER (PARTITION BY hour) AS traffic_share,
       sum(response_size)::BIGINT AS total_response_bytes,
       count(*) FILTER (status_code >= 400) AS error_requests,
       count(*) FILTER (status_code >= 500) AS server_errors,
       quantile_cont(duration_ms, 0.5) AS p50_duration_ms,
       quantile_cont(duration_ms, 0.95) AS p95_duration_ms,
       quantile_cont(duration_ms, 0.99) AS p99_duration_ms
FROM (SELECT *, date_trunc('hour', created_at) AS hour FROM raw_requests)
GROUP BY hour, upstream
