SELECT * EXCLUDE (event_date) FROM {{exported}} WHERE event_time IS NOT NULL
