SELECT
    sink_name,
    batch_id,
    commits.partition_id,
    committed_at,
    max(message_offset) + 1 AS end_offset,
    greatest(coalesce(end_offset - until_offset, 0), 0) AS offset_lag
FROM {{commits}} AS commits
LEFT JOIN {{messages}} AS messages
    ON messages.partition_id = commits.partition_id AND broker_time <= committed_at
GROUP BY sink_name, batch_id, commits.partition_id, committed_at, until_offset
