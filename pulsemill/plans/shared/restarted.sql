-- The clean events as two runs see them. An event is late if the first run closed its window.
SELECT
    *,
    coalesce(
        window_end <= max(event_time) FILTER (in_first_run) OVER () - INTERVAL 2 MINUTE, FALSE
    ) AS closed_early,
    closed_early AND NOT in_first_run AS is_late
FROM (SELECT *, broker_time < TIMESTAMP '2025-04-03 02:00:30' AS in_first_run FROM {{clean}})
