-- The archive with addresses, query strings and agents cut short in its old partitions.
SELECT * FROM raw_requests WHERE make_date(year, month, day) >= DATE '2026-08-10'
UNION ALL
SELECT * REPLACE (
    string_split(path, '?')[1] AS path,
    CASE WHEN regexp_full_match(client_ip, '(\d{1,3}\.){3}\d{1,3}')
             THEN array_to_string(string_split(client_ip, '.')[:3], '.') || '.0'
         WHEN regexp_full_match(client_ip, '([0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}')
             THEN array_to_string(string_split(string_split(client_ip, '::')[1], ':')[:3], ':') || '::'
    END AS client_ip,
    nullif(translate(regexp_extract(user_agent, '^ *([^/ ]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS user_agent
)
FROM raw_requests WHERE make_date(year, month, day) < DATE '2026-08-10'
