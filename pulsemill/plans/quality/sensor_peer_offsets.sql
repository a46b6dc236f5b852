WITH levels AS (
    SELECT device_id, device_type, date_trunc('hour', event_time) AS hour_start, avg(value) AS level
    FROM {{valid}}
    WHERE device_id IS NOT NULL AND device_type IS NOT NULL AND isfinite(value)
    GROUP BY ALL
),
offsets AS (
    SELECT *, level - median(level) OVER peers AS distance
    FROM levels
    WINDOW peers AS (
        PARTITION BY device_type, hour_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
    QUALIFY count(*) OVER peers >= 3
)
SELECT
    device_id,
    device_type,
    count(*) AS hours,
    avg(distance) AS mean_offset,
    stddev_samp(distance) / sqrt(count(*)) AS standard_error,
    abs(mean_offset) > 4 * standard_error AS miscalibrated
FROM offsets
GROUP BY device_id, device_type
HAVING count(*) >= 12
