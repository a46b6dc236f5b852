WITH source AS {{stored}}
SELECT DISTINCT ON (event_date, device_type)
    event_date, device_type, event_rows, events_per_day, mean_duration, std_duration
FROM {{judged}}
