-- Requests, mean latency and errors per upstream.
SELECT upstream,
       count(*) AS total_requests,
       round(sum(duration_ms) * 100 / count(duration_ms)) / 100 AS avg_duration_ms,
       count(*) FILTER (status_code >= 400) AS error_requests
FROM raw_requests
GROUP BY 1
