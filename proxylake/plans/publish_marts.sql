-- The serving tables before and after the archive's marts replace the source's.
WITH keyed AS (
    SELECT mart, is_new, status_code, response_size,
           [CASE mart WHEN 'mart_traffic_by_hour' THEN date_trunc('hour', created_at)::VARCHAR
                      WHEN 'mart_traffic_by_upstream' THEN upstream
                      ELSE created_at::DATE::VARCHAR END] AS key
    FROM (
        SELECT *, unnest(['mart_traffic_by_hour', 'mart_latency_percentiles',
                          'mart_error_rate', 'mart_traffic_by_upstream']) AS mart
        FROM (SELECT *, false AS is_new FROM requests UNION ALL BY NAME SELECT *, true AS is_new FROM raw_requests)
    )
)
SELECT mart,
       count(DISTINCT key) FILTER (NOT is_new) AS rows_before,
       count(DISTINCT key) FILTER (is_new) AS rows_after,
       (sum(1) FILTER (is_new))::BIGINT AS total_requests,
       (sum(coalesce(status_code >= 400, false)::INT)
           FILTER (is_new AND mart IN ('mart_error_rate', 'mart_traffic_by_upstream')))::BIGINT AS error_requests,
       (sum(response_size) FILTER (is_new AND mart = 'mart_traffic_by_hour'))::BIGINT AS total_response_bytes
FROM (
    SELECT unnest(['mart_traffic_by_hour', 'mart_latency_percentiles',
                   'mart_error_rate', 'mart_traffic_by_upstream']) AS mart
) LEFT JOIN keyed USING (mart)
GROUP BY mart
