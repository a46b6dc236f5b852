WITH source AS {{stored}}
SELECT
    event_id, device_id, device_type, event_time, event_date, event_duration,
    mean_duration, std_duration,
    CASE
        WHEN event_rows = 1 THEN 'single'
        WHEN survives THEN 'kept'
        WHEN event_duration > mean_duration THEN 'high'
        ELSE 'low'
    END AS verdict
FROM {{judged}}
