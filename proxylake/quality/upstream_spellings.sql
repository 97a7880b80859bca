-- Upstream texts that differ from a busier one only in case, outer spaces or trailing slashes.
WITH counted AS (
    SELECT upstream, count(*) AS requests, rtrim(lower(trim(upstream, ' ')), '/') AS server
    FROM raw_requests WHERE upstream IS NOT NULL GROUP BY upstream
)
SELECT upstream, requests,
       first(upstream) OVER busiest_first AS usual_spelling,
       first(requests) OVER busiest_first AS usual_requests
FROM counted
WINDOW busiest_first AS (PARTITION BY server ORDER BY requests DESC, upstream)
QUALIFY upstream <> usual_spelling
