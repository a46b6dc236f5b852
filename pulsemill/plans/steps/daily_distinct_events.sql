WITH source AS {{stored}}
SELECT DISTINCT event_date, device_type, events_per_day FROM {{judged}}
