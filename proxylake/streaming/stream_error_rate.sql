-- The daily error rate of the newest version of every request.
SELECT created_at::DATE::TIMESTAMP AS day,
       count(*) AS total_requests,
       count(*) FILTER (status_code >= 400) AS error_requests,
       round(count(*) FILTER (status_code >= 400) * 10000 / count(*)) / 10000 AS error_rate
FROM (SELECT * FROM request_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1)
GROUP BY 1
