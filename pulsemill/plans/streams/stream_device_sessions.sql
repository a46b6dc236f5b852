WITH pauses AS (
    SELECT
        *,
        epoch_us(event_time)
            - lag(epoch_us(event_time)) OVER (PARTITION BY device_id ORDER BY event_time)
            > 300000000 AS follows_pause
    FROM {{clean}}
    WHERE device_id IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY device_id ORDER BY event_time) AS burst
    FROM pauses
)
SELECT
    device_id,
    min(event_time) AS session_start,
    max(event_time) AS session_last,
    count(*) AS event_rows,
    sum(event_duration) AS total_duration
FROM numbered
GROUP BY device_id, burst, watermark
HAVING session_last + INTERVAL 5 MINUTE <= watermark
