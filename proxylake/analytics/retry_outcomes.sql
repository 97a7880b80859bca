-- Failures, and what the same client's next like request within a minute came to.
WITH attempts AS (
    SELECT *,
           lead(created_at) OVER same_call <= created_at + INTERVAL 60 SECOND AS has_retry,
           lead(status_code) OVER same_call AS next_status
    FROM requests
    WHERE created_at IS NOT NULL AND client_ip IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL
    WINDOW same_call AS (PARTITION BY client_ip, method, path ORDER BY created_at, id)
)
SELECT created_at::DATE AS day, upstream,
       count(*) AS failures,
       count(*) FILTER (has_retry) AS retried,
       count(*) FILTER (has_retry AND next_status < 400) AS recovered
FROM attempts
WHERE status_code = 429 OR status_code >= 500
GROUP BY 1, 2
