-- One day of the source, with its partition.
SELECT *, 2026 AS year, 8 AS month, 18 AS day
FROM requests
WHERE created_at::DATE = DATE '2026-08-18'
