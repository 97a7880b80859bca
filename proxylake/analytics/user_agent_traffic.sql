-- Daily traffic per kind of client software.
WITH named AS (
    SELECT created_at::DATE AS day, client_ip, status_code,
           nullif(translate(regexp_extract(user_agent, '^ *([^/ ]*)', 1),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS product
    FROM raw_requests
)
SELECT day, product,
       count(*) AS total_requests,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS traffic_share,
       count(DISTINCT client_ip) AS clients,
       count(*) FILTER (status_code >= 400) AS error_requests
FROM named
GROUP BY day, product
