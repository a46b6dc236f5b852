-- The messages that are no clean event, each with the first reason that applies.
SELECT
    *,
    CASE
        WHEN payload_bytes = 0 THEN 'empty'
        WHEN NOT is_object THEN 'malformed'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN event_duration IS NULL THEN 'no_duration'
        ELSE 'non_positive_duration'
    END AS reason
FROM {{parsed}}
WHERE NOT is_clean
