WITH devices AS (
    SELECT
        event_date,
        device_type,
        device_id,
        count(*) AS event_rows,
        list_sort(list(event_duration))[ceil(0.95 * count(*))::BIGINT] AS p95_event_duration
    FROM {{measured}}
    WHERE device_id IS NOT NULL
    GROUP BY event_date, device_type, device_id
    HAVING count(*) >= 20
)
SELECT
    event_date,
    device_type,
    row_number() OVER (
        PARTITION BY event_date, device_type ORDER BY p95_event_duration DESC, device_id
    )::INT AS place,
    device_id,
    event_rows,
    p95_event_duration
FROM devices
QUALIFY place <= 5
