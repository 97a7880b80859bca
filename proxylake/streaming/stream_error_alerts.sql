-- The sliding quarter hours in which an upstream had many server errors.
WITH windowed AS (
    SELECT upstream, status_code,
           time_bucket(INTERVAL 5 MINUTE, created_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM requests WHERE created_at IS NOT NULL AND upstream IS NOT NULL
)
SELECT upstream, window_start,
       window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS requests,
       count(*) FILTER (status_code >= 500) AS failures,
       failures / count(*) AS failure_rate
FROM windowed
GROUP BY upstream, window_start
HAVING failures >= 3 AND failures * 5 >= count(*)
