-- The size of each target before and after three daily runs on the clean archive.
WITH runs(turn, run_day) AS (
    VALUES (1, DATE '2026-09-08'), (2, DATE '2026-07-14'), (3, DATE '2026-09-07')
), versions AS (
    SELECT clean_archive.* EXCLUDE (year, month, day), 0 AS since, coalesce(turn, 4) AS until
    FROM clean_archive LEFT JOIN runs ON make_date(year, month, day) = run_day
    UNION ALL
    SELECT requests.*, turn, 4 FROM requests JOIN runs ON created_at::DATE = run_day
), built AS (
    SELECT turn, run_day,
           count(since) = count(DISTINCT id) FILTER (
               status_code IS NOT NULL AND upstream IS NOT NULL AND created_at IS NOT NULL
               AND duration_ms >= 0 AND response_size >= 0
               AND method IN ('GET', 'POST', 'PUT', 'DELETE', 'PATCH', 'HEAD', 'OPTIONS', 'CONNECT')
           ) AS passed,
           count(DISTINCT date_trunc('hour', created_at)) AS mart_traffic_by_hour,
           count(DISTINCT created_at::DATE) AS mart_latency_percentiles,
           count(DISTINCT created_at::DATE) AS mart_error_rate,
           count(DISTINCT upstream) AS mart_traffic_by_upstream
    FROM runs LEFT JOIN versions ON since <= turn AND turn < until
    GROUP BY turn, run_day
), served AS (
    SELECT *, coalesce(last_value(if(passed, size, NULL) IGNORE NULLS) OVER (PARTITION BY target ORDER BY turn), 0) AS rows_after
    FROM (UNPIVOT built ON COLUMNS('^mart_') INTO NAME target VALUE size)
), changes AS (
    SELECT run_day, target, if(passed, 'written', 'skipped') AS state,
           lag(rows_after, 1, 0) OVER (PARTITION BY target ORDER BY turn) AS rows_before, rows_after
    FROM served
    UNION ALL
    SELECT run_day, 'archive', 'written',
           (SELECT count(*) FROM versions WHERE until = turn), (SELECT count(*) FROM versions WHERE since = turn)
    FROM runs
)
SELECT *, rows_before > 0 AND rows_after = 0 AS emptied FROM changes
