WITH remaining AS (
    SELECT *
    FROM {{clean}}
    WHERE window_end <= watermark
    QUALIFY event_id IS NULL
        OR row_number() OVER (PARTITION BY event_id, event_time, device_type, value) = 1
)
SELECT window_start, device_type, count(*) AS event_rows, avg(value) AS avg_value
FROM remaining
GROUP BY ALL
