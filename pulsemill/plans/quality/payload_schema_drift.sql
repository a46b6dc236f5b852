WITH fields AS (
    SELECT
        broker_time,
        field_name,
        CASE json_type(members[list_position(names, field_name)])
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            ELSE 'number'
        END AS json_type
    FROM (SELECT *, unnest(list_distinct(names)) AS field_name FROM {{documents}})
)
SELECT
    field_name,
    json_type,
    count(*) AS messages,
    min(broker_time) AS first_seen,
    max(broker_time) AS last_seen,
    CASE
        WHEN field_name IN ('event_id', 'device_id', 'device_type', 'event_timestamp')
            THEN json_type IN ('string', 'null')
        ELSE field_name IN ('event_duration', 'value') AND json_type IN ('number', 'null')
    END AS expected
FROM fields
GROUP BY field_name, json_type
