SELECT
    device_type,
    count(*) AS event_rows,
    count(DISTINCT window_end) FILTER (window_end <= watermark) AS closed_windows,
    count(DISTINCT window_end) FILTER (window_end > watermark) AS open_windows,
    max(window_end) FILTER (window_end <= watermark) AS published_until
FROM {{clean}}
GROUP BY device_type
