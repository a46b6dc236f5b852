SELECT
    window_start, window_end, device_type, avg(value) AS avg_value, closed_early AS before_restart
FROM {{restarted}}
WHERE window_end <= watermark AND NOT is_late
GROUP BY ALL
