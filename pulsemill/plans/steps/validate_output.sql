SELECT
    unnest([
        'event_id', 'device_id', 'device_type', 'event_timestamp', 'event_duration', 'value',
        'event_time'
    ]) AS column_name,
    unnest(['string', 'string', 'string', 'string', 'double', 'double', 'timestamp']) AS data_type,
    count(*) AS row_count,
    count(*) - unnest([
        count(event_id), count(device_id), count(device_type), count(event_timestamp),
        count(event_duration), count(value), count(event_time)
    ]) AS null_count
FROM stored_events
