SELECT
    date_trunc('minute', broker_time) AS minute_start,
    count(*) AS messages,
    sum(payload_bytes)::BIGINT AS payload_bytes,
    count(*) FILTER (is_clean) AS clean_events,
    count(*) FILTER (NOT is_clean) AS rejected,
    count(*) / 60 AS messages_per_second
FROM {{parsed}}
GROUP BY minute_start
