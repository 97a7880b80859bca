-- The mart rows that differ before and after one partition is extracted again.
WITH versions AS (
    SELECT *, 'served' AS side FROM raw_requests
    UNION ALL BY NAME
    SELECT *, 'built' AS side FROM raw_requests WHERE make_date(year, month, day) <> DATE '2026-08-25'
    UNION ALL BY NAME
    SELECT *, 'built' AS side FROM requests WHERE created_at::DATE = DATE '2026-08-25'
), marts AS (
    SELECT side, 'mart_traffic_by_hour' AS mart, date_trunc('hour', created_at) AS bucket, NULL::TEXT AS upstream,
           count(*) AS requests, [sum(response_size)]::TEXT AS figures
    FROM versions GROUP BY 1, 3
    UNION ALL
    SELECT side, 'mart_latency_percentiles', created_at::DATE::TIMESTAMP, NULL, count(*),
           (quantile_cont(duration_ms, [0.5, 0.95, 0.99])::DECIMAL(30, 2)[])::TEXT
    FROM versions GROUP BY 1, 3
    UNION ALL
    SELECT side, 'mart_error_rate', created_at::DATE::TIMESTAMP, NULL, count(*),
           (count(*) FILTER (status_code >= 400))::TEXT
    FROM versions GROUP BY 1, 3
    UNION ALL
    SELECT side, 'mart_traffic_by_upstream', NULL, upstream, count(*),
           [round(sum(duration_ms) * 100 / count(duration_ms)), count(*) FILTER (status_code >= 400)]::TEXT
    FROM versions GROUP BY 1, 4
)
SELECT mart, bucket, upstream,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'built' THEN 'added' ELSE 'removed' END AS change,
       max(requests) FILTER (side = 'served') AS served_requests,
       max(requests) FILTER (side = 'built') AS built_requests
FROM marts
GROUP BY mart, bucket, upstream
HAVING count(DISTINCT (requests, figures)) = count(*)
