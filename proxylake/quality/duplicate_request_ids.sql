-- The ids that occur more than once.
SELECT id AS request_id,
       count(*) AS copies,
       count(DISTINCT (method, path, status_code, duration_ms, response_size, upstream, client_ip, user_agent,
                       created_at)) AS versions,
       count(DISTINCT make_date(year, month, day)) AS partitions,
       min(make_date(year, month, day)) AS first_partition,
       max(make_date(year, month, day)) AS last_partition
FROM raw_requests
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
