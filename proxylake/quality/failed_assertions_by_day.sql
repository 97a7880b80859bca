-- The failure log of the archived days, without its free text.
WITH offences AS (
    SELECT make_date(year, month, day)::TIMESTAMP AS data_interval_start, id, method,
           unnest([
               if(id IS NULL, ['id', 'not_null'], NULL),
               if(method IS NULL, ['method', 'not_null'], NULL),
               if(status_code IS NULL, ['status_code', 'not_null'], NULL),
               if(duration_ms IS NULL, ['duration_ms', 'not_null'], NULL),
               if(response_size IS NULL, ['response_size', 'not_null'], NULL),
               if(created_at IS NULL, ['created_at', 'not_null'], NULL),
               if(duration_ms < 0, ['duration_ms', 'non_negative'], NULL),
               if(response_size < 0, ['response_size', 'non_negative'], NULL),
               if(copies > 1, ['id', 'unique'], NULL),
               if(method NOT IN ('GET', 'POST', 'PUT', 'DELETE', 'PATCH', 'HEAD', 'OPTIONS', 'CONNECT'),
                  ['method', 'accepted_values'], NULL)
           ]) AS broken
    FROM (SELECT *, count(id) OVER (PARTITION BY year, month, day, id) AS copies FROM raw_requests)
)
SELECT data_interval_start,
       data_interval_start + INTERVAL 1 DAY AS data_interval_end,
       broken[1] AS column_name,
       broken[2] AS check_type,
       CASE broken[2] WHEN 'unique' THEN count(DISTINCT id)
                      WHEN 'accepted_values' THEN count(DISTINCT method)
                      ELSE count(*) END AS failures
FROM offences
WHERE broken IS NOT NULL
GROUP BY data_interval_start, broken
