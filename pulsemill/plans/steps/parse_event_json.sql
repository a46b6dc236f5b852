SELECT
    partition_id, message_offset, is_object,
    event_id, device_id, device_type, event_timestamp, event_duration, value
FROM {{parsed}}
