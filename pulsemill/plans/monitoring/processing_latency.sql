WITH waits AS (
    SELECT
        sink_name,
        broker_time,
        (epoch_us(min(committed_at)) - epoch_us(broker_time)) / 1e6 AS latency
    FROM {{messages}} JOIN {{commits}} USING (partition_id)
    WHERE from_offset <= message_offset AND message_offset < until_offset
    GROUP BY sink_name, partition_id, message_offset, broker_time
)
SELECT
    sink_name,
    date_trunc('minute', broker_time) AS minute_start,
    count(*) AS messages,
    avg(latency) AS mean_seconds,
    max(latency) AS max_seconds
FROM waits
GROUP BY ALL
