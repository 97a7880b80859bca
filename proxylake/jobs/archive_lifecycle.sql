-- The daily figures after each of five jobs, worked out on an archive from which nothing is ever removed.
WITH source AS (
    SELECT *, created_at::DATE AS filed FROM requests WHERE created_at IS NOT NULL
), expired AS (
    SELECT * EXCLUDE (year, month, day), make_date(year, month, day) AS filed FROM raw_requests
), rerun AS (
    FROM expired WHERE filed <> DATE '2026-08-18' UNION ALL FROM source WHERE filed = DATE '2026-08-18'
), filled AS (
    FROM rerun UNION ALL FROM source WHERE filed NOT IN (SELECT filed FROM rerun)
), winners AS (
    SELECT * EXCLUDE (feed_seq, received_at), created_at::DATE AS filed FROM request_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1 AND filed >= DATE '2026-08-27'
), merged AS (
    FROM filled WHERE filed < DATE '2026-08-27' OR NOT EXISTS (FROM winners WHERE winners.id = filled.id)
    UNION ALL FROM winners
), compacted AS (
    FROM merged WHERE filed < DATE '2026-08-27'
    UNION ALL
    SELECT DISTINCT * REPLACE (coalesce(created_at::DATE, filed) AS filed) FROM merged WHERE merged.filed >= DATE '2026-08-27'
), stages AS (
    SELECT 'expire' AS stage, * FROM expired
    UNION ALL SELECT 'rerun', * FROM rerun
    UNION ALL SELECT 'fill', * FROM filled
    UNION ALL SELECT 'merge', * FROM merged
    UNION ALL SELECT 'compact', * FROM compacted
)
SELECT stage, created_at::DATE::TIMESTAMP AS day,
       count(*) AS total_requests,
       count(*) FILTER (filed < DATE '2026-08-27') AS expired_requests,
       count(*) FILTER (status_code >= 400) AS error_requests,
       quantile_cont(duration_ms, 0.95) AS p95_duration_ms
FROM stages
GROUP BY 1, 2
