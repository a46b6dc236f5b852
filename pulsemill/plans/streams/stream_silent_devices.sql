WITH contacts AS (
    SELECT DISTINCT device_id, broker_time, max(broker_time) OVER () AS newest FROM {{parsed}}
)
SELECT
    device_id,
    broker_time AS silent_since,
    lead(broker_time) OVER (PARTITION BY device_id ORDER BY broker_time) AS heard_again,
    (epoch_us(coalesce(heard_again, newest)) - epoch_us(broker_time)) / 1e6 AS silent_seconds
FROM contacts
WHERE device_id IS NOT NULL
QUALIFY silent_seconds > 1800
