-- Each client's greatest number of requests in a sliding minute.
WITH rated AS (
    SELECT client_ip, created_at,
           count(*) OVER (PARTITION BY client_ip ORDER BY epoch_us(created_at) RANGE 59999999 PRECEDING) AS rate
    FROM requests WHERE created_at IS NOT NULL AND client_ip <> ''
)
SELECT client_ip,
       count(*) AS requests,
       max(rate) AS peak_rate,
       first(created_at ORDER BY rate DESC, created_at) AS peak_at,
       count(*) FILTER (rate > 10) AS over_limit_requests
FROM rated
GROUP BY client_ip
