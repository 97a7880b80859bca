-- Each client's requests, split at every pause of over 30 minutes.
WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY client_ip ORDER BY created_at, id) + INTERVAL 30 MINUTE
               AS opens
    FROM requests WHERE created_at IS NOT NULL AND client_ip <> ''
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_ip ORDER BY created_at, id) AS visit FROM marked
)
SELECT client_ip,
       min(created_at) AS started_at,
       max(created_at) AS ended_at,
       count(*) AS requests,
       count(*) FILTER (status_code >= 400) AS error_requests,
       sum(response_size)::BIGINT AS response_bytes,
       first(path ORDER BY created_at, id) AS entry_path,
       last(path ORDER BY created_at, id) AS exit_path
FROM numbered
GROUP BY client_ip, visit
