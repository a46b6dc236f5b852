SELECT window_start, window_end, device_type, avg(value) AS avg_value FROM {{clean}} GROUP BY ALL
