-- Where each day's rows end up: dropped as copies, quarantined or published.
WITH collapsed AS (
    SELECT * EXCLUDE (year, month, day), count(*) AS copies FROM raw_requests GROUP BY ALL
), checked AS (
    SELECT *,
           coalesce(
               id IS NOT NULL AND status_code IS NOT NULL AND upstream IS NOT NULL AND created_at IS NOT NULL
               AND duration_ms >= 0 AND response_size >= 0
               AND method IN ('GET', 'POST', 'PUT', 'DELETE', 'PATCH', 'HEAD', 'OPTIONS', 'CONNECT'),
               false
           ) AS sound
    FROM collapsed
), judged AS (
    SELECT *, sound AND count(*) OVER (PARTITION BY id, sound) = 1 AS clean FROM checked
)
SELECT created_at::DATE::TIMESTAMP AS day,
       sum(copies)::BIGINT AS archive_rows,
       sum(copies - 1)::BIGINT AS dropped_copies,
       count(*) FILTER (NOT clean) AS quarantined_rows,
       count(*) FILTER (clean) AS published_requests,
       count(*) FILTER (clean AND status_code >= 400) AS error_requests,
       quantile_cont(duration_ms, 0.95) FILTER (clean) AS p95_duration_ms
FROM judged
GROUP BY 1
