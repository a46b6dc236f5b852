SELECT
    device_id,
    device_type,
    event_id AS last_event_id,
    event_time AS last_event_time,
    event_duration AS last_duration,
    value AS last_value,
    min(event_time) OVER sensor AS first_event_time,
    count(*) OVER sensor AS event_rows
FROM {{clean}}
WHERE device_id IS NOT NULL AND device_type IS NOT NULL
WINDOW sensor AS (PARTITION BY device_id, device_type)
QUALIFY row_number() OVER (
    sensor ORDER BY event_time DESC, broker_time DESC, partition_id DESC, message_offset DESC
) = 1
