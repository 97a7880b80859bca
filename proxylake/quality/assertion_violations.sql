-- One row per archived row and row-level assertion that it breaks.
WITH offences AS (
    SELECT *,
           unnest([
               if(id IS NULL, ['request_id', 'not_null'], NULL),
               if(method IS NULL, ['http_method', 'not_null'], NULL),
               if(status_code IS NULL, ['status_code', 'not_null'], NULL),
               if(duration_ms IS NULL, ['duration_ms', 'not_null'], NULL),
               if(response_size IS NULL, ['response_size', 'not_null'], NULL),
               if(created_at IS NULL, ['requested_at', 'not_null'], NULL),
               if(duration_ms < 0, ['duration_ms', 'non_negative', duration_ms::VARCHAR], NULL),
               if(response_size < 0, ['response_size', 'non_negative', response_size::VARCHAR], NULL),
               if(method NOT IN ('GET', 'POST', 'PUT', 'DELETE', 'PATCH', 'HEAD', 'OPTIONS', 'CONNECT'),
                  ['http_method', 'accepted_values', method], NULL)
           ]) AS broken
    FROM raw_requests
)
SELECT broken[1] AS column_name, broken[2] AS check_type, broken[3] AS bad_value,
       id AS request_id, created_at AS requested_at, make_date(year, month, day) AS partition_day
FROM offences
WHERE broken IS NOT NULL
