SELECT window_start, window_end, device_type, count(*) AS event_rows
FROM {{restarted}}
GROUP BY ALL
HAVING bool_and(is_late)
