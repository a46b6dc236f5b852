-- The topic, with arrival times in UTC.
SELECT
    partition_id,
    message_offset,
    broker_time AT TIME ZONE 'UTC' AS broker_time,
    value AS payload,
    coalesce(octet_length(value), 0) AS payload_bytes
FROM topic_messages
