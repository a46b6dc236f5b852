WITH source AS {{stored}}
SELECT event_date, device_type, event_id, event_duration FROM {{judged}} WHERE survives
