WITH source AS {{stored}}
SELECT
    event_date, device_type, event_id, event_duration,
    abs(event_duration - mean_duration) AS deviation,
    3 * std_duration AS allowed_deviation
FROM {{judged}}
