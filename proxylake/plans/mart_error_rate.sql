-- Errors and their share per day.
SELECT created_at::DATE::TIMESTAMP AS day,
       count(*) AS total_requests,
       count(*) FILTER (status_code >= 400) AS error_requests,
       round(count(*) FILTER (status_code >= 400) * 10000 / count(*)) / 10000 AS error_rate
FROM raw_requests
GROUP BY 1
