WITH ranges AS (FROM {{commits}} WHERE sink_name = 'metrics'),
judged AS (
    SELECT
        *,
        EXISTS (
            FROM ranges
            WHERE ranges.partition_id = clean.partition_id
                AND from_offset <= message_offset AND message_offset < until_offset
        ) AS is_taken,
        NOT EXISTS (
            FROM ranges
            WHERE ranges.partition_id = clean.partition_id AND message_offset < until_offset
        ) AS is_pending
    FROM {{clean}} AS clean
),
owed AS (
    SELECT *, window_end + INTERVAL 2 MINUTE AS closing_time
    FROM judged
    WHERE is_taken OR is_pending
    QUALIFY closing_time <= max(event_time) OVER ()
        AND coalesce(closing_time > max(event_time) FILTER (is_taken) OVER (), TRUE)
)
SELECT
    window_start,
    device_type,
    count(*) FILTER (is_taken) AS recovered_events,
    count(*) FILTER (is_pending) AS new_events,
    avg(value) AS avg_value
FROM owed
GROUP BY window_start, device_type
