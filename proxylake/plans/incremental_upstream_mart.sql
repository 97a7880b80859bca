-- A full rebuild of the upstream mart after two partitions are extracted again.
WITH archive AS (
    SELECT * FROM raw_requests WHERE make_date(year, month, day) NOT IN (DATE '2026-09-07', DATE '2026-09-08')
    UNION ALL BY NAME
    SELECT * FROM requests WHERE created_at::DATE IN (DATE '2026-09-07', DATE '2026-09-08')
)
SELECT upstream,
       count(*) AS total_requests,
       round(sum(duration_ms) * 100 / count(duration_ms)) / 100 AS avg_duration_ms,
       count(*) FILTER (status_code >= 400) AS error_requests,
       (SELECT count(*) FROM raw_requests r WHERE r.upstream IS NOT DISTINCT FROM archive.upstream)
           AS requests_before
FROM archive
GROUP BY upstream
