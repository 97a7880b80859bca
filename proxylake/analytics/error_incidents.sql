-- Runs of adjacent bad quarter hours per upstream.
WITH slotted AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, created_at) AS quarter
    FROM raw_requests WHERE created_at IS NOT NULL AND upstream IS NOT NULL
), bad AS (
    SELECT upstream, quarter,
           quarter - row_number() OVER (PARTITION BY upstream ORDER BY quarter) * INTERVAL 15 MINUTE AS incident
    FROM slotted
    GROUP BY upstream, quarter
    HAVING count(*) FILTER (status_code >= 500) >= greatest(2, count(*) / 4)
)
SELECT upstream,
       min(quarter) AS started_at,
       max(quarter) + INTERVAL 15 MINUTE AS ended_at,
       count(*) AS requests,
       count(*) FILTER (status_code >= 500) AS failures,
       count(DISTINCT client_ip) FILTER (status_code >= 500) AS affected_clients
FROM slotted JOIN bad USING (upstream, quarter)
GROUP BY upstream, incident
