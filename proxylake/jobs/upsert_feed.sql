-- The archive after the newest dated message of each id replaces that id's rows.
WITH winners AS (
    SELECT * EXCLUDE (feed_seq, received_at)
    FROM request_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1 AND created_at IS NOT NULL
)
SELECT * FROM raw_requests ANTI JOIN winners USING (id)
UNION ALL
SELECT *, year(created_at)::INT, month(created_at)::INT, day(created_at)::INT FROM winners
