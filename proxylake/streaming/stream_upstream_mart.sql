-- The upstream mart once every source row has arrived.
SELECT upstream,
       count(*) AS total_requests,
       round(sum(duration_ms) * 100 / count(duration_ms)) / 100 AS avg_duration_ms,
       count(*) FILTER (status_code >= 400) AS error_requests
FROM requests
GROUP BY 1
