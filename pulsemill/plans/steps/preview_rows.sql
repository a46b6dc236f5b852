WITH source AS {{stored}}
SELECT * FROM {{ungated_report}} ORDER BY event_date, device_type LIMIT 50
