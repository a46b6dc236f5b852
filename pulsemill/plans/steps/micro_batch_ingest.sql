SELECT
    (broker_time >= TIMESTAMP '2025-04-03')::BIGINT
        + (broker_time >= TIMESTAMP '2025-04-03 02:00:30')::BIGINT AS batch_id,
    count(*) AS clean_events,
    min(broker_time) AS first_arrival,
    max(broker_time) AS last_arrival
FROM {{clean}}
GROUP BY batch_id
