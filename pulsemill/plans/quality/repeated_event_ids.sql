SELECT
    event_id,
    count(*) AS copies,
    count(DISTINCT (device_id, device_type, event_timestamp, event_duration, value, event_time))
        AS versions,
    count(DISTINCT device_id) AS devices,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM {{stored}}
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
