WITH rejected AS (
    SELECT * REPLACE (try(decode(payload)) AS payload) FROM {{rejected}}
),
unwrapped AS (
    SELECT * REPLACE (regexp_replace(payload, '(?s)^\s*\[(.*)\]\s*$', '\1') AS payload)
    FROM rejected
),
spelled AS (
    SELECT *, list_distinct(json_keys(if(json_valid(payload), payload, NULL))) AS spellings
    FROM unwrapped
),
time_renamed AS (
    SELECT * REPLACE (if(
        len(list_filter(spellings, lambda name: lower(name) = 'event_timestamp')) = 1,
        regexp_replace(payload, '(?i)"event_timestamp"\s*:', '"event_timestamp":', 'g'),
        payload) AS payload)
    FROM spelled
),
renamed AS (
    SELECT * REPLACE (if(
        len(list_filter(spellings, lambda name: lower(name) = 'event_duration')) = 1,
        regexp_replace(payload, '(?i)"event_duration"\s*:', '"event_duration":', 'g'),
        payload) AS payload)
    FROM time_renamed
),
repaired AS (
    SELECT
        partition_id,
        message_offset,
        broker_time,
        reason,
        (payload)
            .regexp_replace(
                '("(?:event_duration|value)"\s*:\s*)"(-?(?:0|[1-9]\d*)(?:\.\d+)?)"', '\1\2', 'g')
            .encode() AS value
    FROM renamed
),
read_again AS (
    WITH topic_messages AS (SELECT * FROM repaired)
    SELECT
        *,
        CASE
            WHEN regexp_full_match(event_timestamp, '[1-9]\d{9}')
                THEN make_timestamp(try_cast(event_timestamp AS BIGINT) * 1000000)
            WHEN regexp_full_match(event_timestamp, '[1-9]\d{12}')
                THEN make_timestamp(try_cast(event_timestamp AS BIGINT) * 1000)
        END AS epoch_time
    FROM {{parsed}}
)
SELECT
    partition_id,
    message_offset,
    reason,
    event_id,
    device_id,
    device_type,
    coalesce(strftime(epoch_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), event_timestamp)
        AS event_timestamp,
    event_duration,
    read_again.value,
    coalesce(epoch_time, event_time) AS event_time
FROM read_again
JOIN repaired USING (partition_id, message_offset)
WHERE coalesce(epoch_time, read_again.event_time) IS NOT NULL AND event_duration > 0
