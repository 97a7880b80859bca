-- The ten staging assertions, run in full after three partitions are extracted again.
WITH archive AS (
    SELECT * FROM raw_requests
    WHERE make_date(year, month, day) NOT IN (DATE '2026-08-25', DATE '2026-08-27', DATE '2026-09-08')
    UNION ALL BY NAME
    SELECT * FROM requests WHERE created_at::DATE IN (DATE '2026-08-25', DATE '2026-08-27', DATE '2026-09-08')
), judged AS (
    SELECT unnest([
               {column_name: 'request_id', check_type: 'unique', value: id::TEXT, broken: copies > 1},
               ('request_id', 'not_null', NULL, id IS NULL),
               ('http_method', 'not_null', NULL, method IS NULL),
               ('http_method', 'accepted_values', method,
                method NOT IN ('GET', 'POST', 'PUT', 'DELETE', 'PATCH', 'HEAD', 'OPTIONS', 'CONNECT')),
               ('status_code', 'not_null', NULL, status_code IS NULL),
               ('duration_ms', 'not_null', NULL, duration_ms IS NULL),
               ('duration_ms', 'non_negative', NULL, duration_ms < 0),
               ('response_size', 'not_null', NULL, response_size IS NULL),
               ('response_size', 'non_negative', NULL, response_size < 0),
               ('requested_at', 'not_null', NULL, created_at IS NULL)
           ], recursive := true)
    FROM (
        SELECT *, count(id) OVER (PARTITION BY id) AS copies FROM archive
        -- A sound row adds no failure, and keeps every assertion in the result of an empty archive.
        UNION ALL BY NAME
        SELECT 0 AS id, 'GET' AS method, 200 AS status_code, 0 AS duration_ms, 0 AS response_size,
               TIMESTAMP 'epoch' AS created_at
    )
)
SELECT column_name, check_type,
       count(*) FILTER (broken) AS violating_rows,
       count(*) FILTER (broken AND value IS NULL) + count(DISTINCT value) FILTER (broken) AS failures
FROM judged
GROUP BY 1, 2
