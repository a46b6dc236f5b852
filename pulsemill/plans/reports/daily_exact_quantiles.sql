WITH source AS {{measured}},
survivors AS (
    SELECT event_date, device_type, count(*) AS n, list_sort(list(event_duration)) AS durations
    FROM {{judged}}
    WHERE events_per_day >= 500 AND survives
    GROUP BY ALL
)
SELECT
    event_date,
    device_type,
    n AS surviving_rows,
    durations[ceil(0.5 * n)::BIGINT] AS p50_duration,
    durations[ceil(0.9 * n)::BIGINT] AS p90_duration,
    durations[ceil(0.95 * n)::BIGINT] AS p95_duration,
    durations[ceil(0.99 * n)::BIGINT] AS p99_duration,
    durations[n] AS max_duration
FROM survivors
