-- The four marts, stacked.
WITH marts AS (
    SELECT 'mart_traffic_by_hour' AS mart, date_trunc('hour', created_at) AS bucket,
           count(*) AS total_requests,
           sum(response_size)::BIGINT AS total_response_bytes
    FROM raw_requests GROUP BY 2
    UNION ALL BY NAME
    SELECT 'mart_latency_percentiles' AS mart, created_at::DATE::TIMESTAMP AS bucket,
           count(*) AS total_requests,
           quantile_cont(duration_ms, 0.5) AS p50_duration_ms,
           quantile_cont(duration_ms, 0.95) AS p95_duration_ms,
           quantile_cont(duration_ms, 0.99) AS p99_duration_ms
    FROM raw_requests GROUP BY 2
    UNION ALL BY NAME
    SELECT 'mart_error_rate' AS mart, created_at::DATE::TIMESTAMP AS bucket,
           count(*) AS total_requests,
           count(*) FILTER (status_code >= 400) AS error_requests,
           round(count(*) FILTER (status_code >= 400) * 10000 / count(*)) / 10000 AS error_rate
    FROM raw_requests GROUP BY 2
    UNION ALL BY NAME
    SELECT 'mart_traffic_by_upstream' AS mart, upstream,
           count(*) AS total_requests,
           count(*) FILTER (status_code >= 400) AS error_requests,
           round(sum(duration_ms) * 100 / count(duration_ms)) / 100 AS avg_duration_ms
    FROM raw_requests GROUP BY 2
)
SELECT mart, bucket, upstream, total_requests, total_response_bytes,
       p50_duration_ms, p95_duration_ms, p99_duration_ms, error_requests, error_rate, avg_duration_ms
FROM marts
