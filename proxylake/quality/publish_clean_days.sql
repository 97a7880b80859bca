-- The verdict on each partition, and what the published partitions serve for its day.
WITH checked AS (
    SELECT make_date(year, month, day) AS partition_day, created_at,
           count(id) OVER (PARTITION BY id) > 1 AS repeats,
           id IS NOT NULL AND status_code IS NOT NULL AND upstream IS NOT NULL AND created_at IS NOT NULL
           AND duration_ms >= 0 AND response_size >= 0
           AND method IN ('GET', 'POST', 'PUT', 'DELETE', 'PATCH', 'HEAD', 'OPTIONS', 'CONNECT') AS sound
    FROM raw_requests
), verdicts AS (
    SELECT partition_day,
           count(*) AS row_count,
           count(*) FILTER (sound IS NOT true) AS faulty_rows,
           count(*) FILTER (repeats) AS repeated_id_rows,
           faulty_rows = 0 AND repeated_id_rows = 0 AS published
    FROM checked
    GROUP BY 1
), served AS (
    SELECT created_at FROM checked JOIN verdicts USING (partition_day) WHERE published
)
SELECT *, (SELECT count(*) FROM served WHERE created_at::DATE = partition_day) AS served_requests
FROM verdicts
