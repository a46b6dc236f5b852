SELECT
    window_start,
    device_type,
    count(*) AS event_rows,
    avg(value) AS avg_value,
    avg(value) FILTER (closed_early AND in_first_run) AS first_avg,
    CASE
        WHEN NOT bool_or(closed_early AND in_first_run) THEN 'added'
        WHEN bool_or(is_late) THEN 'corrected'
        ELSE 'kept'
    END AS status
FROM {{restarted}}
WHERE window_end <= watermark
GROUP BY window_start, device_type
