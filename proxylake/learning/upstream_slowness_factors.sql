-- Ten passes of fitting path effects and then upstream effects to log latency.
WITH RECURSIVE observed AS (
    SELECT upstream, string_split(path, '?')[1] AS path, ln(1 + duration_ms::DOUBLE) AS y
    FROM raw_requests WHERE upstream IS NOT NULL AND path IS NOT NULL AND duration_ms >= 0
), effects(pass, upstream, requests, effect) AS (
    SELECT 0, upstream, count(*), 0::DOUBLE FROM observed GROUP BY upstream
    UNION ALL
    SELECT pass + 1, upstream, count(*), avg(y - path_effect)
    FROM (
        SELECT pass, upstream, y, avg(y - effect) OVER (PARTITION BY path) AS path_effect
        FROM observed JOIN effects USING (upstream)
        WHERE pass < 10
    )
    GROUP BY pass, upstream
)
SELECT upstream, requests, exp(effect) AS slowness FROM effects WHERE pass = 10
