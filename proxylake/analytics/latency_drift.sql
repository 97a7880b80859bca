-- The greatest gap between the distribution of each upstream's day and that of the week before.
WITH timed AS (
    SELECT upstream, created_at::DATE AS day, duration_ms
    FROM raw_requests WHERE created_at IS NOT NULL AND upstream IS NOT NULL AND duration_ms IS NOT NULL
), samples AS (
    SELECT ends.upstream, ends.day, duration_ms, timed.day = ends.day AS is_current
    FROM (SELECT DISTINCT upstream, day FROM timed) ends
    JOIN timed ON timed.upstream = ends.upstream AND timed.day BETWEEN ends.day - 7 AND ends.day
), shares AS (
    SELECT *,
           count(*) FILTER (is_current) OVER up_to / count(*) FILTER (is_current) OVER whole
           - count(*) FILTER (NOT is_current) OVER up_to / nullif(count(*) FILTER (NOT is_current) OVER whole, 0) AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY upstream, day), up_to AS (PARTITION BY upstream, day ORDER BY duration_ms)
)
SELECT upstream, day,
       count(*) FILTER (is_current) AS current_requests,
       count(*) FILTER (NOT is_current) AS baseline_requests,
       max(abs(gap)) AS distance,
       median(duration_ms) FILTER (is_current) AS current_p50_ms,
       median(duration_ms) FILTER (NOT is_current) AS baseline_p50_ms
FROM shares
GROUP BY upstream, day
HAVING baseline_requests > 0
