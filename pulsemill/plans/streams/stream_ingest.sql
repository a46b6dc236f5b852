SELECT
    window_start,
    window_end,
    device_type,
    count(*) AS event_rows,
    window_end <= watermark AS closed,
    avg(value) FILTER (window_end <= watermark) AS avg_value
FROM {{clean}}
GROUP BY window_start, window_end, device_type, watermark
