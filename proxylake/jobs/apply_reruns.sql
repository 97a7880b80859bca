-- Each day before and after its last successful whole-day run is applied.
WITH held AS (
    SELECT make_date(year, month, day) AS day, count(*) AS size, sum(response_size) AS bytes
    FROM raw_requests GROUP BY 1
), winners AS (
    SELECT data_interval_start::DATE AS day, max(run_seq) AS run_seq
    FROM extract_runs
    WHERE state = 'success'
      AND data_interval_start = data_interval_start::DATE
          AND data_interval_end = data_interval_start + INTERVAL 1 DAY
    GROUP BY 1
), applied AS (
    SELECT day, run_seq, count(id) AS size, sum(response_size) AS bytes
    FROM winners LEFT JOIN extract_rows USING (run_seq)
    GROUP BY ALL
)
SELECT day,
       run_seq AS applied_run_seq,
       coalesce(held.size, 0) AS rows_before,
       coalesce(applied.size, held.size) AS rows_after,
       if(run_seq IS NULL, held.bytes, applied.bytes)::BIGINT AS response_bytes
FROM held FULL JOIN applied USING (day)
