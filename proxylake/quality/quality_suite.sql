-- The 17 assertions, each from its offending rows.
WITH days AS (
    SELECT created_at::DATE AS day, count(duration_ms) AS timed FROM raw_requests GROUP BY 1
), results(relation, column_name, check_type, violating_rows, failures) AS (
    SELECT 'stg_requests', 'request_id', 'unique', count(*), count(DISTINCT id)
    FROM (SELECT id FROM raw_requests WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) > 1)
    UNION ALL
    SELECT 'stg_requests', 'http_method', 'accepted_values', count(*), count(DISTINCT method)
    FROM raw_requests WHERE method NOT IN ('GET', 'POST', 'PUT', 'DELETE', 'PATCH', 'HEAD', 'OPTIONS', 'CONNECT')
    UNION ALL
    SELECT *, offenders
    FROM (VALUES
        ('stg_requests', 'request_id', 'not_null', (SELECT count(*) - count(id) FROM raw_requests)),
        ('stg_requests', 'http_method', 'not_null', (SELECT count(*) - count(method) FROM raw_requests)),
        ('stg_requests', 'status_code', 'not_null', (SELECT count(*) - count(status_code) FROM raw_requests)),
        ('stg_requests', 'duration_ms', 'not_null', (SELECT count(*) - count(duration_ms) FROM raw_requests)),
        ('stg_requests', 'response_size', 'not_null', (SELECT count(*) - count(response_size) FROM raw_requests)),
        ('stg_requests', 'requested_at', 'not_null', (SELECT count(*) - count(created_at) FROM raw_requests)),
        ('stg_requests', 'duration_ms', 'non_negative', (SELECT count(*) FROM raw_requests WHERE duration_ms < 0)),
        ('stg_requests', 'response_size', 'non_negative', (SELECT count(*) FROM raw_requests WHERE response_size < 0)),
        ('mart_traffic_by_hour', 'hour', 'not_null', (SELECT count(*) FROM days WHERE day IS NULL)),
        ('mart_traffic_by_hour', 'total_requests', 'not_null', 0),
        ('mart_latency_percentiles', 'day', 'not_null', (SELECT count(*) FROM days WHERE day IS NULL)),
        ('mart_latency_percentiles', 'p50_duration_ms', 'not_null', (SELECT count(*) FROM days WHERE timed = 0)),
        ('mart_error_rate', 'day', 'not_null', (SELECT count(*) FROM days WHERE day IS NULL)),
        ('mart_error_rate', 'error_rate', 'not_null', 0),
        ('mart_traffic_by_upstream', 'upstream', 'not_null',
            (SELECT least(count(*) - count(upstream), 1) FROM raw_requests))
    ) counted(relation, column_name, check_type, offenders)
)
SELECT *, failures = 0 AS passed FROM results
