-- The source rows of one day, with their number.
SELECT * EXCLUDE (response_size, client_ip, user_agent), count(*) OVER () AS rows_matched
FROM requests
WHERE created_at::DATE = DATE '2026-08-22'
