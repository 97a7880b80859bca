-- Every line of the failure log, typed if it is valid.
WITH iso(form, in_full) AS (
    VALUES ('^(?:(\d{4})-?(\d\d)-?(\d\d)[ T](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-][0-9:]+)|(?s:.*))$',
            '\1-\2-\3 \4:\5:\6.\70\8')
), objects AS (
    SELECT line_no, if(json_valid(line) AND regexp_replace(line, '"(\\.|[^"\\])*"', '', 'g') !~ '.*(NaN|Inf).*', line, NULL)::JSON AS j
    FROM alert_log
), alerts AS (
    SELECT line_no,
           try_cast(replace(replace(regexp_replace(j ->> 'alerted_at', form, in_full), '::', ':00:'), ':.', ':00.') AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC' AS alerted_at,
           j ->> 'dag_id' AS dag_id,
           j ->> 'task_id' AS task_id,
           j ->> 'run_id' AS run_id,
           try_cast(replace(replace(regexp_replace(j ->> 'data_interval_start', form, in_full), '::', ':00:'), ':.', ':00.') AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC' AS data_interval_start,
           try_cast(replace(replace(regexp_replace(j ->> 'data_interval_end', form, in_full), '::', ':00:'), ':.', ':00.') AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC' AS data_interval_end,
           if(json_type(j, 'try_number') LIKE '%BIGINT', try_cast(j ->> 'try_number' AS INT), NULL) AS try_number,
           if(json_type(j, 'max_tries') LIKE '%BIGINT', try_cast(j ->> 'max_tries' AS INT), NULL) AS max_tries,
           j ->> 'log_url' AS log_url,
           j ->> 'exception' AS exception
    FROM objects, iso
    WHERE alerted_at IS NOT NULL AND dag_id IS NOT NULL AND task_id IS NOT NULL
)
SELECT line_no, dag_id IS NOT NULL AS valid, alerts.* EXCLUDE (line_no)
FROM alert_log LEFT JOIN alerts USING (line_no)
