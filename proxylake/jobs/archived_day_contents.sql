-- The part of the inventory that does not depend on how files were written.
SELECT printf('year=%04d/month=%02d/day=%02d', year, month, day) AS folder,
       count(*) AS row_count,
       min(created_at) AS first_created_at,
       max(created_at) AS last_created_at,
       count(*) FILTER (created_at IS NULL) AS undated_rows,
       count(*) FILTER (created_at::DATE <> make_date(year, month, day)) AS misfiled_rows
FROM raw_requests
GROUP BY 1
