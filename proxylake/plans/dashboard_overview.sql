-- Every point of the dashboard, straight from the archive.
SELECT 'total_requests' AS widget, NULL::TIMESTAMP AS day, NULL::VARCHAR AS upstream, count(*)::DOUBLE AS value
FROM raw_requests
UNION ALL
SELECT 'p95_latency', created_at::DATE::TIMESTAMP, NULL, quantile_cont(duration_ms, 0.95)
FROM raw_requests GROUP BY 2
UNION ALL
SELECT 'error_rate', created_at::DATE::TIMESTAMP, NULL,
       round(count(*) FILTER (status_code >= 400) * 10000 / count(*)) / 10000
FROM raw_requests GROUP BY 2
UNION ALL
SELECT 'overall_error_rate', NULL, NULL,
       CASE WHEN count(*) > 0 THEN round(count(*) FILTER (status_code >= 400) * 10000 / count(*)) / 10000 END
FROM raw_requests
UNION ALL
SELECT 'traffic_by_upstream', NULL, upstream, count(*)
FROM raw_requests GROUP BY 3
