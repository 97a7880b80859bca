-- Requests and bytes per hour.
SELECT date_trunc('hour', created_at) AS hour,
       count(*) AS total_requests,
       sum(response_size)::BIGINT AS total_response_bytes
FROM raw_requests
GROUP BY 1
