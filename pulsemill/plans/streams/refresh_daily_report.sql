WITH source AS (
    SELECT *, FALSE AS is_new FROM {{stored}}
    UNION ALL BY NAME
    SELECT event_id, device_type, event_duration, event_time, event_date, TRUE AS is_new
    FROM {{clean}}
),
touched AS (SELECT event_date, device_type, bool_or(is_new) AS refreshed FROM source GROUP BY ALL)
SELECT *
FROM {{ungated_report}} JOIN touched USING (event_date, device_type)
WHERE events_per_day >= 500
