-- The published metrics, with flat bounds in UTC.
SELECT
    time_window['start'] AT TIME ZONE 'UTC' AS window_start,
    time_window['end'] AT TIME ZONE 'UTC' AS window_end,
    device_type,
    avg_value
FROM window_history
