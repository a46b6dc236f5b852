WITH source AS {{clean}}
SELECT * FROM {{ungated_report}} WHERE events_per_day >= 500 ORDER BY event_date, device_type
