WITH source AS {{stored}}
SELECT event_date, device_type, p95_event_duration, events_per_day FROM {{ungated_report}}
