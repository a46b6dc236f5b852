-- The clean events of the topic, each with the watermark that the whole topic leads to.
SELECT *, date_trunc('millisecond', max(event_time) OVER ()) - INTERVAL 2 MINUTE AS watermark
FROM {{parsed}}
WHERE is_clean
