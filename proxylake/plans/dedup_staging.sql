-- The latest row of each id.
SELECT * EXCLUDE (year, month, day)
       RENAME (id AS request_id, method AS http_method, path AS request_path, created_at AS requested_at),
       count(*) OVER (PARTITION BY id) AS copies
FROM raw_requests
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY created_at DESC NULLS LAST, method DESC NULLS LAST, path DESC NULLS LAST,
             status_code DESC NULLS LAST, duration_ms DESC NULLS LAST, response_size DESC NULLS LAST,
             upstream DESC NULLS LAST, client_ip DESC NULLS LAST, user_agent DESC NULLS LAST
) = 1
