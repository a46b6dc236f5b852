SELECT
    device_type,
    count(*) AS event_rows,
    count(*) FILTER (delay > 120) AS over_allowance,
    count(*) FILTER (delay < 0) AS ahead,
    max(delay) AS max_seconds,
    list_sort(list(delay))[ceil(0.5 * count(*))::BIGINT] AS p50_seconds,
    list_sort(list(delay))[ceil(0.95 * count(*))::BIGINT] AS p95_seconds,
    list_sort(list(delay))[ceil(0.99 * count(*))::BIGINT] AS p99_seconds
FROM (SELECT *, (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS delay FROM {{clean}})
GROUP BY device_type
