-- The profile of each request column in each partition.
WITH cells AS (
    SELECT *,
           column_name IN ('id', 'status_code', 'duration_ms', 'response_size') AS is_integer,
           NOT is_integer AND column_name <> 'created_at' AS is_text
    FROM (
        SELECT make_date(year, month, day) AS partition_day, COLUMNS(* EXCLUDE (year, month, day))::VARCHAR
        FROM raw_requests
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (partition_day))))
)
SELECT partition_day, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_rows,
       count(DISTINCT value) AS distinct_values,
       min(if(is_integer, value, NULL)::BIGINT) AS min_value,
       max(if(is_integer, value, NULL)::BIGINT) AS max_value,
       if(is_text, count(*) FILTER (value = ''), NULL) AS empty_rows,
       if(is_text, max(length(value)), NULL)::INT AS max_length
FROM cells
GROUP BY partition_day, column_name, is_text
