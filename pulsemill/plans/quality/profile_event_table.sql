SELECT
    event_date,
    unnest([
        'event_id', 'device_id', 'device_type', 'event_timestamp', 'event_duration', 'value',
        'event_time'
    ]) AS column_name,
    count(*) AS row_count,
    count(*) - unnest([
        count(event_id), count(device_id), count(device_type), count(event_timestamp),
        count(event_duration), count(value), count(event_time)
    ]) AS null_count,
    unnest([
        count(DISTINCT event_id), count(DISTINCT device_id), count(DISTINCT device_type),
        count(DISTINCT event_timestamp), count(DISTINCT event_duration), count(DISTINCT value),
        count(DISTINCT event_time)
    ]) AS distinct_count
FROM {{stored}}
GROUP BY event_date
