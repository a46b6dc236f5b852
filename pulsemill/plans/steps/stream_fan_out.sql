WITH clean AS {{clean}}
SELECT 'events' AS sink_name, count(*) AS "rows" FROM clean
UNION ALL
SELECT 'metrics', count(DISTINCT (window_end, device_type)) FROM clean WHERE window_end <= watermark
UNION ALL
SELECT 'quarantine', count(*) - (SELECT count(*) FROM clean) FROM topic_messages
