WITH source AS (
    SELECT *, (event_time AT TIME ZONE 'Europe/Berlin')::DATE AS event_date FROM stored_events
)
SELECT
    *,
    ((epoch((event_date + 1)::TIMESTAMP AT TIME ZONE 'Europe/Berlin')
        - epoch(event_date::TIMESTAMP AT TIME ZONE 'Europe/Berlin')) / 3600)::INT AS day_hours
FROM {{ungated_report}}
WHERE events_per_day >= 500
