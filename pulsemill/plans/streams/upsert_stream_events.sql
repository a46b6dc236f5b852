WITH stored AS {{stored}},
winners AS (
    SELECT event_id, device_id, device_type, event_timestamp, event_duration, value, event_time
    FROM {{clean}}
    QUALIFY event_id IS NULL OR row_number() OVER (
        PARTITION BY event_id ORDER BY broker_time DESC, partition_id DESC, message_offset DESC
    ) = 1
)
SELECT * EXCLUDE (event_date), 'stored' AS origin FROM stored ANTI JOIN winners USING (event_id)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN stored USING (event_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN stored USING (event_id)
