-- What a correct load leaves in each day of the range.
SELECT day,
       count(id) AS source_rows,
       count(id) AS archived_rows,
       min(created_at) AS first_created_at,
       max(created_at) AS last_created_at,
       sum(response_size)::BIGINT AS response_bytes,
       sum(strlen(path))::BIGINT AS path_bytes,
       true AS verified
FROM (SELECT range::DATE AS day FROM range(DATE '2026-07-27', DATE '2026-09-10', INTERVAL 1 DAY))
LEFT JOIN requests ON created_at::DATE = day
GROUP BY day
