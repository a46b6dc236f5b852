-- The UTC time that event_timestamp names, or null if it is unreadable.
CASE
    WHEN regexp_full_match(event_timestamp, '\d{4}(-\d\d){0,2}')
        THEN try_cast(
            event_timestamp || substr('0000-01-01', length(event_timestamp) + 1) AS TIMESTAMP)
    WHEN NOT regexp_matches(event_timestamp, '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d')
        THEN NULL
    WHEN regexp_full_match(event_timestamp, '.{16}(:[0-5]\d(\.\d{1,6})?)?')
        THEN try_cast(event_timestamp AS TIMESTAMP)
    WHEN regexp_full_match(event_timestamp, '.{16}(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN try_cast(
            regexp_replace(event_timestamp, '^(.{16})([Z+-])', '\1:00\2') AS TIMESTAMPTZ
        ) AT TIME ZONE 'UTC'
END
