-- The export, with the time and day read from the clock text.
SELECT *, event_time::DATE AS event_date
FROM (SELECT *, {{time_from_text}} AS event_time FROM exported_events)
