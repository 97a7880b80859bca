-- The newest version of every request, with the partition of its own day.
SELECT * EXCLUDE (feed_seq, received_at), feed_seq,
       year(created_at)::INT AS year, month(created_at)::INT AS month, day(created_at)::INT AS day
FROM request_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1
