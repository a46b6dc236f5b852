SELECT
    unnest(['time_window.start', 'time_window.end', 'device_type', 'avg_value']) AS column_name,
    unnest(['timestamp', 'timestamp', 'string', 'double']) AS data_type,
    count(*) AS row_count,
    count(*) - unnest([
        count(window_start), count(window_end), count(device_type), count(avg_value)
    ]) AS null_count
FROM {{published}}
