-- The five slowest requests of each day and upstream.
SELECT created_at::DATE AS day, upstream,
       (row_number() OVER (PARTITION BY day, upstream ORDER BY duration_ms DESC, id))::INT AS position,
       id, method, path, status_code, duration_ms, created_at
FROM requests
WHERE created_at IS NOT NULL AND duration_ms IS NOT NULL
QUALIFY position <= 5
