SELECT
    event_date,
    device_type,
    count(*) AS event_rows,
    count(DISTINCT event_id) AS events_per_day,
    avg(event_duration) AS mean_duration,
    CASE
        WHEN count(*) = 1 THEN NULL
        WHEN NOT bool_and(isfinite(event_duration)) THEN 'NaN'::DOUBLE
        WHEN min(event_duration) = max(event_duration) THEN 0
        ELSE stddev_samp(event_duration) FILTER (isfinite(event_duration))
    END AS std_duration
FROM {{valid}}
GROUP BY event_date, device_type
