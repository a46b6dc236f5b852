WITH source AS {{stored}}
SELECT event_date, device_type, events_after_filter FROM {{ungated_report}}
