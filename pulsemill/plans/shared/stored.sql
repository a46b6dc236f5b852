-- The event table, with times and days in UTC.
SELECT
    * REPLACE (event_time AT TIME ZONE 'UTC' AS event_time),
    (stored_events.event_time AT TIME ZONE 'UTC')::DATE AS event_date
FROM stored_events
