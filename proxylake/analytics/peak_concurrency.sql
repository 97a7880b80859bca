-- The greatest load at the start of a request, per upstream and day.
WITH flights AS (
    SELECT upstream, created_at, epoch_us(created_at)::HUGEINT AS began, began + duration_ms::HUGEINT * 1000 AS ended
    FROM requests WHERE upstream IS NOT NULL AND created_at IS NOT NULL AND duration_ms > 0
), loads AS (
    SELECT upstream, created_at, step, sum(step) OVER (PARTITION BY upstream ORDER BY moment) AS in_flight
    FROM (SELECT upstream, created_at, unnest([began, ended]) AS moment, unnest([1, -1]) AS step FROM flights)
)
SELECT upstream,
       created_at::DATE AS day,
       count(*) AS started_requests,
       max(in_flight)::BIGINT AS peak_in_flight,
       first(created_at ORDER BY in_flight DESC, created_at) AS peak_at
FROM loads
WHERE step = 1
GROUP BY 1, 2
