WITH points AS (
    SELECT
        device_type,
        window_start,
        if(min(avg_value) = max(avg_value), min(avg_value), avg(avg_value)) AS avg_value
    FROM {{published}}
    WHERE window_start IS NOT NULL AND isfinite(avg_value)
    GROUP BY device_type, window_start
)
SELECT
    point.*,
    count(*) AS baseline_points,
    avg(earlier.avg_value) AS baseline_mean,
    stddev_samp(earlier.avg_value) AS baseline_std
FROM points AS point
JOIN points AS earlier
    ON earlier.device_type IS NOT DISTINCT FROM point.device_type
    AND earlier.window_start >= point.window_start - INTERVAL 30 MINUTE
    AND earlier.window_start < point.window_start
GROUP BY point.device_type, point.window_start, point.avg_value
HAVING baseline_points >= 10
    AND min(earlier.avg_value) < max(earlier.avg_value)
    AND abs(point.avg_value - baseline_mean) > 3 * baseline_std
