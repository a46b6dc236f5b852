SELECT event_id, device_id, device_type, event_timestamp, event_duration, value
FROM {{parsed}}
WHERE is_object
