SELECT
    event_id, device_id, device_type,
    strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS event_timestamp,
    event_duration, value
FROM {{exported}}
