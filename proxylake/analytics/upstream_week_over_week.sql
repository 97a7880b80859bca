-- Each upstream's days beside the same weekday a week earlier.
WITH daily AS (
    SELECT upstream, created_at::DATE AS day, count(*) AS requests,
           count(*) FILTER (status_code >= 400) / count(*) AS error_rate
    FROM raw_requests WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(later.upstream, earlier.upstream) AS upstream,
       coalesce(later.day, earlier.day + 7) AS day,
       coalesce(later.requests, 0) AS requests,
       coalesce(earlier.requests, 0) AS prior_requests,
       coalesce(later.requests, 0) / earlier.requests AS traffic_ratio,
       later.error_rate,
       earlier.error_rate AS prior_error_rate
FROM daily later
FULL JOIN daily earlier ON later.upstream IS NOT DISTINCT FROM earlier.upstream AND later.day = earlier.day + 7
WHERE coalesce(later.day, earlier.day + 7) <= (SELECT max(day) FROM daily)
