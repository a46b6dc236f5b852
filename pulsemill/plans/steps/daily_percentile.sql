WITH source AS {{stored}}
SELECT event_date, device_type, p95_event_duration FROM {{ungated_report}}
