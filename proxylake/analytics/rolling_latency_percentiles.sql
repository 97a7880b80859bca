-- Each upstream's latency over the seven days that end on each of its days.
WITH timed AS (
    SELECT upstream, created_at::DATE AS day, duration_ms
    FROM raw_requests WHERE created_at IS NOT NULL AND duration_ms IS NOT NULL
)
SELECT ends.upstream, ends.day,
       count(*) AS window_requests,
       count(DISTINCT timed.day)::INT AS days_with_data,
       quantile_cont(duration_ms, 0.5) AS p50_duration_ms,
       quantile_cont(duration_ms, 0.95) AS p95_duration_ms,
       quantile_cont(duration_ms, 0.99) AS p99_duration_ms
FROM (SELECT DISTINCT upstream, day FROM timed) ends
JOIN timed ON timed.upstream IS NOT DISTINCT FROM ends.upstream AND timed.day BETWEEN ends.day - 6 AND ends.day
GROUP BY 1, 2
