-- Traffic for every subset of four dimensions.
SELECT grouping(day, upstream, method, status_class)::INT AS rolled_up, day, upstream, method, status_class,
       count(*) AS total_requests,
       sum(response_size)::BIGINT AS total_response_bytes,
       count(DISTINCT client_ip) AS clients
FROM (
    SELECT created_at::DATE AS day, upstream, method, response_size, client_ip,
           CASE WHEN status_code BETWEEN 100 AND 599 THEN (status_code // 100) || 'xx'
                WHEN status_code IS NOT NULL THEN 'other' END AS status_class
    FROM raw_requests
)
GROUP BY CUBE (day, upstream, method, status_class)
HAVING count(*) > 0
