WITH source AS {{stored}},
outcomes AS (
    SELECT event_date, device_type, CASE
        WHEN event_time IS NULL THEN 'no_time'
        WHEN event_duration IS NULL OR event_duration <= 0 THEN 'bad_duration'
        WHEN device_type IS NULL THEN 'no_type'
    END AS outcome
    FROM source
    UNION ALL
    SELECT event_date, device_type, CASE
        WHEN events_per_day < 500 THEN 'low_volume'
        WHEN survives THEN 'used'
        ELSE 'outlier'
    END
    FROM {{judged}}
)
SELECT *, count(*) AS event_rows FROM outcomes WHERE outcome IS NOT NULL GROUP BY ALL
