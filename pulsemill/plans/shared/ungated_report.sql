-- The daily report of the relation "source", for groups of any volume.
SELECT
    event_date,
    device_type,
    list_sort(list(event_duration))[ceil(0.95 * count(*))::BIGINT] AS p95_event_duration,
    events_per_day,
    count(DISTINCT event_id) AS events_after_filter
FROM {{judged}}
WHERE survives
GROUP BY event_date, device_type, events_per_day
