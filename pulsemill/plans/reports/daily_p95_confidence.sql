WITH source AS {{stored}},
survivors AS (
    SELECT
        event_date,
        device_type,
        count(*) AS surviving_rows,
        list_sort(list(event_duration)) AS durations,
        1.9599639845400536 * sqrt(count(*) * 0.95 * 0.05) AS reach
    FROM {{judged}}
    WHERE survives AND events_per_day >= 500
    GROUP BY event_date, device_type
)
SELECT
    event_date,
    device_type,
    surviving_rows,
    durations[floor(0.95 * surviving_rows - reach)::BIGINT] AS lower_bound,
    durations[ceil(0.95 * surviving_rows)::BIGINT] AS p95_event_duration,
    durations[ceil(0.95 * surviving_rows + reach)::BIGINT + 1] AS upper_bound
FROM survivors
