-- Each day before and after the missing days are filled and the latest three refreshed.
WITH held AS (
    SELECT make_date(year, month, day) AS day, count(*) AS size, sum(response_size) AS bytes,
           row_number() OVER (ORDER BY year DESC, month DESC, raw_requests.day DESC) AS recency
    FROM raw_requests GROUP BY year, month, raw_requests.day
), offered AS (
    SELECT created_at::DATE AS day, count(*) AS size, sum(response_size) AS bytes
    FROM requests WHERE created_at IS NOT NULL GROUP BY 1
)
SELECT day,
       CASE WHEN held.size IS NULL THEN 'filled'
            WHEN recency <= 3 THEN 'refreshed'
            ELSE 'kept' END AS action,
       coalesce(held.size, 0) AS rows_before,
       coalesce(if(action = 'kept', held.size, offered.size), 0) AS rows_after,
       if(action = 'kept', held.bytes, offered.bytes)::BIGINT AS response_bytes
FROM held FULL JOIN offered USING (day)
