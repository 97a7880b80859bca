-- Each hour's volume against the median and median deviation of its peers.
WITH hours AS (
    SELECT range AS hour, count(created_at) AS requests, (hour(range), isodow(range) > 5) AS season
    FROM range(TIMESTAMP '2026-07-29', TIMESTAMP '2026-09-09', INTERVAL 1 HOUR)
    LEFT JOIN raw_requests ON date_trunc('hour', created_at) = range
    GROUP BY range
), centred AS (
    SELECT *, median(requests) OVER (PARTITION BY season) AS expected FROM hours
), scaled AS (
    SELECT *, greatest(median(abs(requests - expected)) OVER (PARTITION BY season), 1) AS spread FROM centred
)
SELECT hour, requests, expected, spread,
       (requests - expected) / spread AS score,
       CASE WHEN score >= 5 THEN 'surge' WHEN score <= -5 THEN 'drop' ELSE 'normal' END AS verdict
FROM scaled
