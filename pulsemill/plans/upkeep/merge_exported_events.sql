WITH added AS (
    SELECT DISTINCT *
    FROM {{exported}} ANTI JOIN stored_events USING (event_id)
    WHERE event_id IS NOT NULL AND event_duration > 0 AND event_time IS NOT NULL
),
merged AS (
    SELECT event_date, device_type, FALSE AS is_added FROM {{stored}}
    UNION ALL
    SELECT event_date, device_type, TRUE FROM added
)
SELECT
    event_date,
    device_type,
    count(*) FILTER (NOT is_added) AS rows_before,
    count(*) FILTER (is_added) AS rows_added,
    count(*) AS rows_after
FROM merged
GROUP BY event_date, device_type
