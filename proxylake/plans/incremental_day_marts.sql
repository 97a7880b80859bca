-- A full rebuild of the daily marts after three partitions are extracted again.
WITH replaced AS (
    SELECT unnest([DATE '2026-08-25', DATE '2026-08-27', DATE '2026-09-08']) AS replaced_day
), old_rows AS (
    SELECT *, make_date(year, month, day) IN (FROM replaced) AS gone FROM raw_requests
), new_rows AS (
    SELECT * FROM requests WHERE created_at::DATE IN (FROM replaced)
), touched AS (
    SELECT created_at FROM old_rows WHERE gone UNION SELECT created_at FROM new_rows
), rebuilt AS (
    SELECT created_at::DATE::TIMESTAMP AS day,
           count(*) AS total_requests,
           count(*) FILTER (status_code >= 400) AS error_requests,
           round(count(*) FILTER (status_code >= 400) * 10000 / count(*)) / 10000 AS error_rate,
           quantile_cont(duration_ms, 0.5) AS p50_duration_ms,
           quantile_cont(duration_ms, 0.95) AS p95_duration_ms,
           quantile_cont(duration_ms, 0.99) AS p99_duration_ms
    FROM (SELECT * FROM old_rows WHERE NOT gone UNION ALL BY NAME SELECT * FROM new_rows)
    GROUP BY 1
)
SELECT *, EXISTS (FROM touched WHERE created_at::DATE::TIMESTAMP IS NOT DISTINCT FROM rebuilt.day) AS refreshed
FROM rebuilt
