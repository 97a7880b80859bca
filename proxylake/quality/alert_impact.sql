-- The alerts of each day, and its source rows that are nowhere in the archive.
WITH iso(form, in_full) AS (
    VALUES ('^(?:(\d{4})-?(\d\d)-?(\d\d)[ T](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-][0-9:]+)|(?s:.*))$',
            '\1-\2-\3 \4:\5:\6.\70\8')
), objects AS (
    SELECT if(json_valid(line) AND regexp_replace(line, '"(\\.|[^"\\])*"', '', 'g') !~ '.*(NaN|Inf).*', line, NULL)::JSON AS j
    FROM (SELECT DISTINCT line FROM alert_log)
), alerts AS (
    SELECT j ->> 'dag_id' AS dag_id,
           j ->> 'task_id' AS task_id,
           try_cast(replace(replace(regexp_replace(j ->> 'alerted_at', form, in_full), '::', ':00:'), ':.', ':00.') AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC' AS alerted_at,
           try_cast(replace(replace(regexp_replace(j ->> 'data_interval_start', form, in_full), '::', ':00:'), ':.', ':00.') AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC' AS data_interval_start
    FROM objects, iso
), days AS (
    SELECT data_interval_start::DATE AS day,
           count(*) AS alerts,
           count(DISTINCT dag_id) AS failed_jobs,
           max(alerted_at) AS last_alerted_at
    FROM alerts
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY 1
), unarchived AS (
    SELECT * FROM requests ANTI JOIN raw_requests USING (id)
)
SELECT *,
       (SELECT count(*) FROM requests WHERE created_at::DATE = day) AS source_rows,
       (SELECT count(*) FROM unarchived WHERE created_at::DATE = day) AS unarchived_rows
FROM days
