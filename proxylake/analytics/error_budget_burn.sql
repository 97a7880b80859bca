-- Daily and month-to-date use of a budget of one failure in a hundred requests.
WITH daily AS (
    SELECT upstream, created_at::DATE AS day, count(*) AS requests, count(*) FILTER (status_code >= 500) AS failures
    FROM raw_requests WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT *,
       100 * failures / requests AS burn_rate,
       (sum(requests) OVER so_far)::BIGINT AS month_requests,
       (sum(failures) OVER so_far)::BIGINT AS month_failures,
       100 * month_failures / month_requests AS budget_used,
       100 * month_failures > month_requests AS exhausted
FROM daily
WINDOW so_far AS (PARTITION BY upstream, date_trunc('month', day) ORDER BY day)
