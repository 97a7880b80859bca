-- The part of the upkeep report that does not depend on how files were written.
WITH filed AS (
    SELECT * EXCLUDE (year, month, day),
           make_date(year, month, day) AS origin,
           coalesce(created_at::DATE, origin) AS home
    FROM raw_requests
), kept AS (
    SELECT DISTINCT * EXCLUDE (origin) FROM filed
)
SELECT day,
       (SELECT count(*) FROM filed WHERE origin = day) AS rows_before,
       (SELECT count(*) FROM filed WHERE origin = day AND home <> origin) AS moved_out,
       (SELECT count(*) FROM filed WHERE home = day AND home <> origin) AS moved_in,
       (SELECT count(*) FROM filed WHERE home = day) - (SELECT count(*) FROM kept WHERE home = day)
           AS dropped_copies,
       (SELECT count(*) FROM kept WHERE home = day) AS rows_after
FROM (SELECT origin AS day FROM filed UNION SELECT home FROM filed)
