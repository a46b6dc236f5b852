-- Each message with its typed fields, and whether it is a clean event.
WITH picked AS (
    SELECT
        * EXCLUDE (names, members),
        list_transform(
            ['event_id', 'device_id', 'device_type', 'event_timestamp', 'event_duration', 'value'],
            lambda name: members[list_position(names, name)]
        ) AS fields
    FROM {{documents}}
),
converted AS (
    SELECT
        * EXCLUDE (fields),
        list_transform(fields, lambda field: json_extract_string(field, '$')) AS texts,
        list_transform(fields, lambda field: CASE
            WHEN json_type(field) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                OR json_extract_string(field, '$') IN ('NaN', 'Infinity', '-Infinity')
            THEN json_extract_string(field, '$')::DOUBLE
        END) AS numbers
    FROM picked
),
typed AS (
    SELECT
        * EXCLUDE (texts, numbers),
        texts[1] AS event_id,
        texts[2] AS device_id,
        texts[3] AS device_type,
        texts[4] AS event_timestamp,
        numbers[5] AS event_duration,
        numbers[6] AS value
    FROM converted
)
SELECT
    *,
    event_time::DATE AS event_date,
    date_trunc('minute', event_time) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    coalesce(event_time IS NOT NULL AND event_duration > 0, FALSE) AS is_clean
FROM (SELECT *, {{time_from_text}} AS event_time FROM typed)
