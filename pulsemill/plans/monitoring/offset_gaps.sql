SELECT
    partition_id,
    message_offset + 1 AS first_missing,
    lead(message_offset) OVER in_order - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_offsets,
    broker_time AS time_before,
    lead(broker_time) OVER in_order AS time_after
FROM {{messages}}
WINDOW in_order AS (PARTITION BY partition_id ORDER BY message_offset)
QUALIFY missing_offsets > 0
