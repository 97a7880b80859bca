-- Probers of dead paths, labelled with the lowest prober that a chain of shared paths reaches.
WITH RECURSIVE dead AS (
    SELECT path FROM raw_requests GROUP BY path HAVING bool_and(status_code IS NOT DISTINCT FROM 404)
), probes AS (
    SELECT DISTINCT client_ip, path FROM raw_requests JOIN dead USING (path) WHERE client_ip <> ''
), links AS (
    SELECT DISTINCT a.client_ip AS one, b.client_ip AS other FROM probes a JOIN probes b USING (path)
), reach(origin, client_ip) AS (
    SELECT one, one FROM links GROUP BY one HAVING one = min(other)
    UNION
    SELECT origin, other FROM reach JOIN links ON one = client_ip WHERE other > origin
), labelled AS (
    SELECT client_ip, min(origin) AS group_ip FROM reach GROUP BY client_ip
)
SELECT client_ip, group_ip, count(*) OVER (PARTITION BY group_ip) AS group_size, count(*) AS dead_paths
FROM labelled JOIN probes USING (client_ip)
GROUP BY client_ip, group_ip
