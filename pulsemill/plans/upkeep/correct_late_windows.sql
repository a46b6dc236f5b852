SELECT
    window_start,
    device_type,
    count(*) FILTER (NOT is_late) AS on_time_events,
    count(*) FILTER (is_late) AS late_events,
    avg(value) FILTER (NOT is_late) AS published_avg,
    avg(value) AS corrected_avg
FROM (SELECT *, broker_time > window_end + INTERVAL 2 MINUTE AS is_late FROM {{clean}})
GROUP BY window_start, device_type
HAVING bool_or(is_late)
