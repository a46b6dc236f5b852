WITH readings AS (
    SELECT device_id, device_type, event_time, avg(DISTINCT value) AS value
    FROM {{stored}}
    WHERE device_id IS NOT NULL AND device_type IS NOT NULL AND event_time IS NOT NULL
        AND isfinite(value)
    GROUP BY ALL
),
gaps AS (
    SELECT
        *,
        lead(event_time) OVER in_order AS next_time,
        lead(value) OVER in_order AS next_value,
        date_diff('microsecond', event_time, next_time) AS gap_micros
    FROM readings
    WINDOW in_order AS (PARTITION BY device_id, device_type ORDER BY event_time)
),
points AS (
    SELECT *, unnest(range(date_trunc('minute', event_time), next_time, INTERVAL 1 MINUTE)) AS point
    FROM gaps
    WHERE gap_micros <= 300e6
)
SELECT device_id, device_type, event_time AS grid_time, value AS grid_value, 0e0 AS gap_seconds
FROM readings
WHERE event_time = date_trunc('minute', event_time)
UNION ALL
SELECT
    device_id,
    device_type,
    point,
    value + (next_value - value) * (date_diff('microsecond', event_time, point) / gap_micros),
    gap_micros / 1e6
FROM points
WHERE point > event_time
