SELECT
    partition_id, message_offset,
    event_id, device_id, device_type, event_timestamp, event_duration, value, event_time
FROM {{clean}} AS clean
WHERE NOT EXISTS (
    SELECT 1
    FROM {{commits}} AS commits
    WHERE sink_name = 'events'
        AND commits.partition_id = clean.partition_id
        AND until_offset > message_offset
)
