WITH readings AS (
    SELECT DISTINCT device_id, device_type, event_time, value
    FROM {{stored}}
    WHERE device_id IS NOT NULL AND device_type IS NOT NULL AND event_time IS NOT NULL
        AND isfinite(value)
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY device_id, device_type ORDER BY event_time, value)
            - row_number() OVER (PARTITION BY device_id, device_type, value ORDER BY event_time)
            AS run
    FROM readings
)
SELECT
    device_id,
    device_type,
    min(event_time) AS run_start,
    max(event_time) AS run_end,
    value AS stuck_value,
    count(*) AS readings
FROM runs
GROUP BY device_id, device_type, value, run
HAVING count(*) >= 10
