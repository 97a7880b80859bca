-- The daily figures of the full archive, which expiry must not change.
SELECT created_at::DATE::TIMESTAMP AS day,
       count(*) AS total_requests,
       count(*) FILTER (make_date(year, month, raw_requests.day) < DATE '2026-08-27') AS expired_requests,
       count(*) FILTER (status_code >= 400) AS error_requests,
       sum(response_size)::BIGINT AS total_response_bytes,
       quantile_cont(duration_ms, 0.5) AS p50_duration_ms,
       quantile_cont(duration_ms, 0.95) AS p95_duration_ms,
       quantile_cont(duration_ms, 0.99) AS p99_duration_ms
FROM raw_requests
GROUP BY 1
