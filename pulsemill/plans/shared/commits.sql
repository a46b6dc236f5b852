-- The committed rows of the commit log, with times in UTC.
SELECT * REPLACE (committed_at AT TIME ZONE 'UTC' AS committed_at)
FROM sink_batches
WHERE committed_at IS NOT NULL
