-- Each declared rule, judged on the counts of the values in its column.
WITH cells AS (
    SELECT column_name, value, count(*) AS occurrences
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_requests)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), rules AS (
    SELECT *,
           column_name IN ('id', 'status_code', 'duration_ms', 'response_size', 'year', 'month', 'day') AS is_integer,
           column_name IN ('method', 'path', 'upstream', 'client_ip', 'user_agent') AS is_text,
           CASE WHEN check_type IN ('not_null', 'unique') THEN is_integer OR is_text OR column_name = 'created_at'
                WHEN check_type = 'non_negative' THEN is_integer
                WHEN check_type = 'accepted_values' THEN (is_integer OR is_text) AND accepted_values IS NOT NULL
           END AS runnable
    FROM check_rules
), offending AS (
    SELECT rule_id,
           sum(occurrences) AS offending_rows,
           sum(if(check_type IN ('unique', 'accepted_values'), 1, occurrences)) AS failed
    FROM rules JOIN cells USING (column_name)
    WHERE CASE check_type
        WHEN 'not_null' THEN value IS NULL
        WHEN 'unique' THEN value IS NOT NULL AND occurrences > 1
        WHEN 'non_negative' THEN starts_with(value, '-')
        WHEN 'accepted_values' THEN NOT list_contains(accepted_values, value)
    END
    GROUP BY rule_id
)
SELECT rule_id,
       if(runnable, if(failed > 0, 'fail', 'pass'), 'invalid') AS status,
       if(runnable, coalesce(offending_rows, 0), NULL)::BIGINT AS violating_rows,
       if(runnable, coalesce(failed, 0), NULL)::BIGINT AS failures
FROM rules LEFT JOIN offending USING (rule_id)
