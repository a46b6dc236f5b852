SELECT
    device_id,
    count(*) AS messages,
    count(*) FILTER (event_time IS NULL) AS bad_time,
    count(*) FILTER (event_duration IS NULL OR event_duration <= 0) AS bad_duration,
    count(*) FILTER (NOT is_clean) AS rejected,
    rejected / count(*) AS reject_share
FROM {{parsed}}
GROUP BY device_id
