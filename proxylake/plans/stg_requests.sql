-- The archive under its analysis names.
SELECT * EXCLUDE (year, month, day)
       RENAME (id AS request_id, method AS http_method, path AS request_path, created_at AS requested_at)
FROM raw_requests
