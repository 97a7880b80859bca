-- Volume, errors and latency per method and route.
SELECT method,
       array_to_string(
           [if(regexp_full_match(part, '[0-9]+|[0-9a-fA-F-]{16,}'), ':id', part)
            FOR part IN string_split(string_split(path, '?')[1], '/')],
           '/'
       ) AS route,
       count(*) AS total_requests,
       count(DISTINCT path) AS distinct_paths,
       count(*) FILTER (status_code >= 400) AS error_requests,
       sum(duration_ms)::BIGINT AS total_duration_ms,
       quantile_cont(duration_ms, 0.95) AS p95_duration_ms
FROM raw_requests
GROUP BY 1, 2
