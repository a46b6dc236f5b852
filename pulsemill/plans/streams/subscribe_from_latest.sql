WITH received AS (
    SELECT *
    FROM {{messages}}
    QUALIFY coalesce(
        message_offset > max(message_offset) FILTER (broker_time < TIMESTAMP '2025-04-03')
            OVER (PARTITION BY partition_id),
        TRUE)
)
SELECT
    partition_id,
    min(message_offset) AS first_offset,
    max(message_offset) AS last_offset,
    count(*) AS messages,
    sum(payload_bytes)::BIGINT AS payload_bytes
FROM received
GROUP BY partition_id
