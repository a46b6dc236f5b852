WITH redelivered AS (
    SELECT
        device_type,
        count(*) - 1 AS extra_copies,
        date_diff('microsecond', min(broker_time), max(broker_time)) / 1e6 AS delay
    FROM {{clean}}
    WHERE event_id IS NOT NULL
    GROUP BY event_id, device_id, device_type, event_time
    HAVING count(*) > 1
)
SELECT
    device_type,
    list_min([pow(2, n) FOR n IN range(64) IF pow(2, n) >= delay]) AS within_seconds,
    count(*) AS redelivered_events,
    sum(extra_copies)::BIGINT AS extra_copies,
    sum(count(*)) OVER (PARTITION BY device_type ORDER BY within_seconds)
        / sum(count(*)) OVER (PARTITION BY device_type) AS covered_share
FROM redelivered
GROUP BY device_type, within_seconds
