-- The first finding for each id on which source and archive disagree.
WITH archive AS (
    SELECT DISTINCT ON (id) *, count(*) OVER (PARTITION BY id) AS copies FROM raw_requests WHERE id IS NOT NULL
), compared AS (
    SELECT coalesce(s.id, a.id) AS id,
           coalesce(copies, 0) AS archive_rows,
           concat_ws(',',
               if(s.method IS DISTINCT FROM a.method, 'method', NULL),
               if(s.path IS DISTINCT FROM a.path, 'path', NULL),
               if(s.status_code IS DISTINCT FROM a.status_code, 'status_code', NULL),
               if(s.duration_ms IS DISTINCT FROM a.duration_ms, 'duration_ms', NULL),
               if(s.response_size IS DISTINCT FROM a.response_size, 'response_size', NULL),
               if(s.upstream IS DISTINCT FROM a.upstream, 'upstream', NULL),
               if(s.client_ip IS DISTINCT FROM a.client_ip, 'client_ip', NULL),
               if(s.user_agent IS DISTINCT FROM a.user_agent, 'user_agent', NULL),
               if(s.created_at IS DISTINCT FROM a.created_at, 'created_at', NULL)
           ) AS differences,
           CASE WHEN a.id IS NULL THEN 'not_archived'
                WHEN s.id IS NULL THEN 'not_in_source'
                WHEN copies > 1 THEN 'repeated'
                WHEN differences <> '' THEN 'changed'
                WHEN a.created_at::DATE IS DISTINCT FROM make_date(year, month, day) THEN 'misfiled'
           END AS finding
    FROM requests s FULL JOIN archive a ON s.id = a.id
)
SELECT id, finding, archive_rows, if(finding = 'changed', differences, NULL) AS changed_columns
FROM compared
WHERE finding IS NOT NULL
