SELECT * EXCLUDE (event_date) FROM {{stored}}
