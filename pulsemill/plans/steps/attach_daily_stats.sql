WITH source AS {{stored}}
SELECT event_date, device_type, event_id, event_duration, event_rows, mean_duration, std_duration
FROM {{judged}}
