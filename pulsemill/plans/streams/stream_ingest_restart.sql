SELECT
    window_start,
    device_type,
    count(*) AS event_rows,
    bool_or(window_end <= watermark AND NOT is_late) AS in_metrics,
    avg(value) FILTER (window_end <= watermark AND NOT is_late) AS avg_value
FROM {{restarted}}
GROUP BY window_start, device_type
