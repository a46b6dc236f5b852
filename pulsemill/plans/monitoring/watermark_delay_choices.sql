WITH timeline AS (
    SELECT
        window_end,
        device_type,
        max(event_time) OVER (
            ORDER BY floor(epoch(broker_time) / 20)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest
    FROM {{clean}}
)
SELECT
    delay_seconds,
    (SELECT count(*) FROM timeline) AS clean_events,
    count(window_end) AS dropped_events,
    count(DISTINCT (window_end, device_type)) FILTER (window_end IS NOT NULL) AS affected_windows
FROM (SELECT unnest([30, 60, 120, 300, 900, 3600]) AS delay_seconds)
LEFT JOIN timeline ON window_end <= newest - to_seconds(delay_seconds)
GROUP BY delay_seconds
