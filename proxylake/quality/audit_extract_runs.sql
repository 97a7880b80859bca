-- Each run's interval in the source against what the run fetched.
WITH due AS (
    SELECT run_seq, id
    FROM extract_runs JOIN requests ON created_at >= data_interval_start AND created_at < data_interval_end
), missing AS (
    SELECT * FROM due ANTI JOIN extract_rows USING (run_seq, id)
)
SELECT run_seq,
       coalesce(
           data_interval_start = data_interval_start::DATE
           AND data_interval_end = data_interval_start + INTERVAL 1 DAY,
           false
       ) AS whole_day,
       (SELECT count(*) FROM due WHERE run_seq = run.run_seq) AS source_rows,
       (SELECT count(*) FROM extract_rows WHERE run_seq = run.run_seq) AS fetched_rows,
       (SELECT count(DISTINCT id) FROM extract_rows WHERE run_seq = run.run_seq) AS fetched_ids,
       (SELECT count(*) FROM missing WHERE run_seq = run.run_seq) AS missing_rows
FROM extract_runs run
