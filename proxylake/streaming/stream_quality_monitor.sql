-- Hourly counts of the rows that break each class of assertion.
WITH checked AS (
    SELECT date_trunc('hour', created_at) AS hour,
           method IS NULL OR status_code IS NULL OR duration_ms IS NULL OR response_size IS NULL
               OR upstream IS NULL OR created_at IS NULL AS has_null,
           duration_ms < 0 OR response_size < 0 AS has_negative,
           method NOT IN ('GET', 'POST', 'PUT', 'DELETE', 'PATCH', 'HEAD', 'OPTIONS', 'CONNECT') AS has_bad_method
    FROM requests
)
SELECT hour,
       count(*) AS checked_rows,
       count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (has_negative) AS negative_rows,
       count(*) FILTER (has_bad_method) AS bad_method_rows,
       count(*) FILTER (has_null OR has_negative OR has_bad_method) AS quarantined_rows,
       checked_rows - quarantined_rows AS passed_rows
FROM checked
GROUP BY hour
