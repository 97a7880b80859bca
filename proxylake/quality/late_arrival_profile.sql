-- The arrival lag of each day's requests.
WITH arrivals AS (
    SELECT created_at, min(received_at) OVER (PARTITION BY id) AS arrived_at
    FROM request_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1
)
SELECT created_at::DATE AS day,
       count(*) AS requests,
       count(*) FILTER (arrived_at >= created_at::DATE + INTERVAL 1 DAY) AS missed_at_midnight,
       quantile_cont((epoch_us(arrived_at) - epoch_us(created_at)) / 1e6, 0.5) AS p50_lag_s,
       quantile_cont((epoch_us(arrived_at) - epoch_us(created_at)) / 1e6, 0.99) AS p99_lag_s,
       greatest(max(arrived_at::DATE - created_at::DATE), 0)::INT AS lookback_days
FROM arrivals
WHERE created_at IS NOT NULL
GROUP BY 1
