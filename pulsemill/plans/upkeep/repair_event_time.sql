SELECT *, old_time::DATE IS DISTINCT FROM new_time::DATE AS day_changed
FROM (
    SELECT
        event_id, device_id, event_timestamp,
        event_time AS old_time,
        {{time_from_text}} AS new_time
    FROM {{stored}}
)
WHERE new_time IS NOT NULL AND old_time IS DISTINCT FROM new_time
