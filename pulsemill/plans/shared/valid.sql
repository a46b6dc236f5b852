-- The stored events with a time and a positive duration.
SELECT * FROM {{stored}} WHERE event_time IS NOT NULL AND event_duration > 0
