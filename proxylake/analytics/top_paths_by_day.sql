-- The ten leading paths of each day by three measures.
WITH totals AS (
    SELECT created_at::DATE AS day, string_split(path, '?')[1] AS path,
           count(*) AS requests,
           count(*) FILTER (status_code >= 400) AS errors,
           sum(response_size)::BIGINT AS bytes
    FROM raw_requests WHERE created_at IS NOT NULL AND path IS NOT NULL
    GROUP BY 1, 2
)
SELECT day, measure,
       (row_number() OVER (PARTITION BY day, measure ORDER BY amount DESC, path))::INT AS position,
       path, amount
FROM totals UNPIVOT (amount FOR measure IN (requests, errors, bytes))
WHERE amount > 0
QUALIFY position <= 10
