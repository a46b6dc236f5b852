SELECT event_id, event_timestamp, {{time_from_text}} AS event_time FROM stored_events
