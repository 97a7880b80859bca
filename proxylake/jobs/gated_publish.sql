-- What four consecutive runs on an empty archive build and serve.
WITH runs AS (
    SELECT run_day,
           count(id) AS extracted_rows,
           count(id) FILTER (
               id IS NOT NULL AND status_code IS NOT NULL AND upstream IS NOT NULL AND created_at IS NOT NULL
               AND duration_ms >= 0 AND response_size >= 0
               AND method IN ('GET', 'POST', 'PUT', 'DELETE', 'PATCH', 'HEAD', 'OPTIONS', 'CONNECT')
           ) AS sound_rows
    FROM (SELECT DATE '2026-08-02' + range::INT AS run_day FROM range(4))
    LEFT JOIN requests ON created_at::DATE = run_day
    GROUP BY run_day
), built AS (
    SELECT run_day, extracted_rows,
           (sum(extracted_rows) OVER (ORDER BY run_day))::BIGINT AS built_requests,
           bool_and(sound_rows = extracted_rows) OVER (ORDER BY run_day) AS passed
    FROM runs
)
SELECT *, max(CASE WHEN passed THEN built_requests END) OVER (ORDER BY run_day) AS published_requests
FROM built
