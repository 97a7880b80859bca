-- Each task's distinct alerts, split at every pause of over six hours.
WITH iso(form, in_full) AS (
    VALUES ('^(?:(\d{4})-?(\d\d)-?(\d\d)[ T](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-][0-9:]+)|(?s:.*))$',
            '\1-\2-\3 \4:\5:\6.\70\8')
), objects AS (
    SELECT if(json_valid(line) AND regexp_replace(line, '"(\\.|[^"\\])*"', '', 'g') !~ '.*(NaN|Inf).*', line, NULL)::JSON AS j
    FROM (SELECT DISTINCT line FROM alert_log)
), alerts AS (
    SELECT j ->> 'dag_id' AS dag_id,
           j ->> 'task_id' AS task_id,
           j ->> 'run_id' AS run_id,
           try_cast(replace(replace(regexp_replace(j ->> 'alerted_at', form, in_full), '::', ':00:'), ':.', ':00.') AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC' AS alerted_at
    FROM objects, iso
    WHERE alerted_at IS NOT NULL AND dag_id IS NOT NULL AND task_id IS NOT NULL
), marked AS (
    SELECT *, alerted_at > lag(alerted_at) OVER (PARTITION BY dag_id, task_id ORDER BY alerted_at) + INTERVAL 6 HOUR
               AS opens
    FROM alerts
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY dag_id, task_id ORDER BY alerted_at) AS series FROM marked
)
SELECT dag_id, task_id,
       min(alerted_at) AS first_alerted_at,
       max(alerted_at) AS last_alerted_at,
       count(*) AS alerts,
       count(DISTINCT run_id) AS runs
FROM numbered
GROUP BY dag_id, task_id, series
