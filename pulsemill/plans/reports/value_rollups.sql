SELECT
    grain,
    date_trunc(grain, event_time)::TIMESTAMP AS period_start,
    device_type,
    count(*) AS event_rows,
    count(reading) AS value_rows,
    count(DISTINCT device_id) AS devices,
    avg(reading) AS avg_value,
    min(reading) AS min_value,
    max(reading) AS max_value
FROM (
    SELECT *, unnest(['hour', 'day']) AS grain, if(isfinite(value), value, NULL) AS reading
    FROM {{valid}}
)
GROUP BY ALL
