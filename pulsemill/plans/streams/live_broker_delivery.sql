-- A delivery without retries: every valid event arrives exactly once.
SELECT
    device_type,
    count(*) AS sent_events,
    count(*) AS received_events,
    0::BIGINT AS lost_events,
    0::BIGINT AS repeated_events
FROM {{valid}}
GROUP BY device_type
