WITH source AS {{measured}},
tried AS (
    SELECT *, abs(event_duration - mean_duration) <= sigmas * std_duration AS kept
    FROM (SELECT *, unnest([2, 3, 4, 5]) AS sigmas FROM {{judged}})
    WHERE events_per_day >= 500
)
SELECT
    event_date,
    device_type,
    sigmas,
    count(*) FILTER (NOT kept AND event_duration < mean_duration) AS removed_low,
    count(*) FILTER (NOT kept AND event_duration > mean_duration) AS removed_high,
    count(*) FILTER (kept) AS surviving_rows,
    list_sort(list(event_duration) FILTER (kept))[ceil(0.95 * surviving_rows)::BIGINT]
        AS p95_event_duration
FROM tried
GROUP BY event_date, device_type, sigmas
