SELECT
    event_date,
    device_type,
    count(*) AS event_rows,
    count(DISTINCT event_id) AS events_per_day,
    events_per_day >= 500 AS qualified,
    avg(event_duration) AS mean_duration,
    stddev_samp(event_duration) AS std_duration
FROM {{clean}}
WHERE device_type IS NOT NULL AND isfinite(event_duration)
GROUP BY event_date, device_type
