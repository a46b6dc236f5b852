WITH baselines AS (
    SELECT
        device_type,
        avg(event_duration) AS baseline_mean,
        stddev_samp(event_duration) AS baseline_std
    FROM {{measured}}
    GROUP BY device_type
    HAVING count(DISTINCT event_duration) > 1
)
SELECT
    partition_id, message_offset, event_id, device_id, device_type, event_time, event_duration,
    baseline_mean, baseline_std,
    (event_duration - baseline_mean) / baseline_std AS z_score
FROM {{clean}} JOIN baselines USING (device_type)
WHERE isfinite(event_duration) AND abs(z_score) > 3
