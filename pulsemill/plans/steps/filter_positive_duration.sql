SELECT * FROM exported_events WHERE event_duration > 0
