SELECT
    date_trunc('hour', event_time) AS hour_start,
    device_type,
    if(hour_start < TIMESTAMP '2025-03-27', 'summary', 'detail') AS tier,
    count(*) AS event_rows,
    count(*) FILTER (isfinite(value)) AS value_rows,
    avg(value) FILTER (isfinite(value)) AS avg_value
FROM {{stored}}
GROUP BY hour_start, device_type
