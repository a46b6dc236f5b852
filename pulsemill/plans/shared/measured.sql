-- The valid stored events with a type and a finite duration.
SELECT * FROM {{valid}} WHERE device_type IS NOT NULL AND isfinite(event_duration)
