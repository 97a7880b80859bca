-- The five latest source rows and the size of the table.
SELECT (row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id))::INT AS position,
       * EXCLUDE (response_size, client_ip, user_agent),
       count(*) OVER () AS total_rows
FROM requests
QUALIFY position <= 5
