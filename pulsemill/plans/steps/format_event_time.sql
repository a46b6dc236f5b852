SELECT event_id, strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS event_timestamp
FROM {{stored}}
