-- What each day's prefix of the bucket holds after three days have been extracted into the archive.
WITH extracted(filed) AS (
    VALUES (DATE '2026-08-06'), (DATE '2026-09-08'), (DATE '2026-07-28')
), stored AS (
    SELECT make_date(year, month, day) AS filed, true AS is_row, id, response_size, created_at FROM raw_requests
    WHERE make_date(year, month, day) NOT IN (FROM extracted)
    UNION ALL
    SELECT filed, id IS NOT NULL, id, response_size, created_at FROM extracted LEFT JOIN requests ON created_at::DATE = filed
)
SELECT strftime(filed, 'raw/requests/year=%Y/month=%m/day=%d/') AS prefix,
       count(*) FILTER (is_row) AS row_count,
       count(DISTINCT id) AS distinct_ids,
       sum(response_size)::BIGINT AS response_bytes,
       min(created_at) AS first_created_at,
       max(created_at) AS last_created_at
FROM stored
GROUP BY filed
