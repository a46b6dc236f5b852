SELECT event_id, event_time, event_date FROM {{stored}}
