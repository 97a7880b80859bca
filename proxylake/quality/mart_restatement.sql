-- The hours in which the archive's traffic differs from the source's.
WITH archived AS (
    SELECT date_trunc('hour', created_at) AS hour, count(*) AS old_requests, sum(response_size)::BIGINT AS old_bytes
    FROM raw_requests GROUP BY 1
), fresh AS (
    SELECT date_trunc('hour', created_at) AS hour, count(*) AS new_requests, sum(response_size)::BIGINT AS new_bytes
    FROM requests WHERE created_at IS NOT NULL GROUP BY 1
)
SELECT hour,
       CASE WHEN old_requests IS NULL THEN 'added' WHEN new_requests IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       old_requests, new_requests, old_bytes, new_bytes
FROM archived FULL JOIN fresh USING (hour)
WHERE old_requests IS DISTINCT FROM new_requests OR old_bytes IS DISTINCT FROM new_bytes
