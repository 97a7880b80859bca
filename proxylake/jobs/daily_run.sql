-- The marts by day after one partition is extracted again, and whether they may be published.
WITH archive AS (
    SELECT * FROM raw_requests WHERE make_date(year, month, day) <> DATE '2026-09-07'
    UNION ALL BY NAME
    SELECT * FROM requests WHERE created_at::DATE = DATE '2026-09-07'
), sound AS (
    SELECT DISTINCT id
    FROM archive
    WHERE id IS NOT NULL AND status_code IS NOT NULL AND upstream IS NOT NULL AND created_at IS NOT NULL
          AND duration_ms >= 0 AND response_size >= 0
          AND method IN ('GET', 'POST', 'PUT', 'DELETE', 'PATCH', 'HEAD', 'OPTIONS', 'CONNECT')
)
SELECT created_at::DATE::TIMESTAMP AS day,
       count(*) AS total_requests,
       sum(response_size)::BIGINT AS total_response_bytes,
       count(*) FILTER (status_code >= 400) AS error_requests,
       round(count(*) FILTER (status_code >= 400) * 10000 / count(*)) / 10000 AS error_rate,
       quantile_cont(duration_ms, 0.5) AS p50_duration_ms,
       quantile_cont(duration_ms, 0.95) AS p95_duration_ms,
       quantile_cont(duration_ms, 0.99) AS p99_duration_ms,
       (SELECT count(*) FROM sound) = (SELECT count(*) FROM archive) AS published
FROM archive
GROUP BY 1
