SELECT
    date_trunc('minute', event_time) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    device_type,
    avg(value) AS avg_value
FROM {{valid}}
GROUP BY window_start, device_type
