-- Pauses of over an hour between an upstream's requests, or after its last one.
WITH times AS (
    SELECT DISTINCT upstream, created_at FROM requests WHERE upstream IS NOT NULL AND created_at IS NOT NULL
), pauses AS (
    SELECT upstream,
           created_at AS silent_from,
           lead(created_at) OVER (PARTITION BY upstream ORDER BY created_at) AS next_at,
           coalesce(next_at, max(created_at) OVER ()) AS silent_until
    FROM times
)
SELECT upstream, silent_from, silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
       next_at IS NULL AS ongoing
FROM pauses
WHERE silent_until > silent_from + INTERVAL 1 HOUR
