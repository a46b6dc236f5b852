SELECT
    event_date,
    device_id,
    count(*) AS approx_rows,
    sum(count(*)) OVER (PARTITION BY event_date)::BIGINT AS day_rows
FROM {{stored}}
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY event_date, device_id
QUALIFY 100 * approx_rows >= day_rows
