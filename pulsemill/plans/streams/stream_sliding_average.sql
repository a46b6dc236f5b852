WITH spread AS (
    SELECT
        window_start - to_minutes(unnest(range(5))) AS window_start,
        device_type,
        if(isfinite(value), value, NULL) AS reading,
        watermark
    FROM {{clean}}
)
SELECT
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    device_type,
    count(*) AS event_rows,
    avg(reading) AS avg_value,
    min(reading) AS min_value,
    max(reading) AS max_value
FROM spread
WHERE window_end <= watermark
GROUP BY window_start, device_type
