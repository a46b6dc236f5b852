SELECT
    event_id, device_id, device_type, event_timestamp, event_duration, value, event_time, event_date
FROM {{clean}}
