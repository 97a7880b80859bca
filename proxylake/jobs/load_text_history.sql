-- Every line of the dump, typed or rejected.
WITH parts AS (
    SELECT *,
           regexp_extract(
               trim(created_at, ' '),
               '^(\d{4}-\d\d-\d\d)[ T](\d\d):([0-5]\d):([0-5]\d)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d)(?::([0-5]\d))?)?$',
               ['date', 'h', 'm', 's', 'fraction', 'sign', 'offset_h', 'offset_m']
           ) AS t
    FROM request_history
), typed AS (
    SELECT *,
           try_cast(regexp_extract(id, '^ *(-?\d+)(\.0+)? *$', 1) AS BIGINT) AS typed_id,
           try_cast(regexp_extract(status_code, '^ *(-?\d+)(\.0+)? *$', 1) AS INT) AS typed_status,
           try_cast(regexp_extract(duration_ms, '^ *(-?\d+)(\.0+)? *$', 1) AS BIGINT) AS typed_duration,
           try_cast(regexp_extract(response_size, '^ *(-?\d+)(\.0+)? *$', 1) AS BIGINT) AS typed_size,
           ('0' || t.offset_h)::INT * 60 + ('0' || t.offset_m)::INT AS offset_minutes,
           CASE WHEN t.date >= '0001' AND t.h < '24' AND offset_minutes <= 1080 THEN
               try_cast(t.date AS DATE) + to_seconds(t.h::INT * 3600 + t.m::INT * 60 + t.s::INT)
               + to_microseconds(rpad(t.fraction, 6, '0')::INT)
               - to_minutes(if(t.sign = '-', -offset_minutes, offset_minutes))
           END AS typed_time
    FROM parts
), judged AS (
    SELECT line_no,
           CASE WHEN typed_id IS NULL THEN 'id'
                WHEN typed_status IS NULL AND trim(status_code, ' ') NOT IN ('', 'NaN') THEN 'status_code'
                WHEN typed_duration IS NULL AND trim(duration_ms, ' ') NOT IN ('', 'NaN') THEN 'duration_ms'
                WHEN typed_size IS NULL AND trim(response_size, ' ') NOT IN ('', 'NaN') THEN 'response_size'
                WHEN typed_time IS NULL THEN 'created_at'
           END AS rejected_for
    FROM typed
)
SELECT judged.line_no, rejected_for, typed_id AS id, method, path, typed_status AS status_code,
       typed_duration AS duration_ms, typed_size AS response_size, upstream, client_ip, user_agent,
       typed_time AS created_at
FROM judged LEFT JOIN typed ON typed.line_no = if(rejected_for IS NULL, judged.line_no, NULL)
