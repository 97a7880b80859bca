-- The staged requests of a range, found only in the partitions that overlap it.
SELECT * EXCLUDE (year, month, day)
       RENAME (id AS request_id, method AS http_method, path AS request_path, created_at AS requested_at)
FROM raw_requests
WHERE created_at >= TIMESTAMP '2026-08-27 12:00:00' AND created_at < TIMESTAMP '2026-09-02 00:00:00'
  AND make_date(year, month, day) BETWEEN DATE '2026-08-27' AND DATE '2026-09-01'
