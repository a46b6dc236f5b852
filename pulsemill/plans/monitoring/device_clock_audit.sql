WITH timeline AS (
    SELECT
        device_id,
        (epoch_us(event_time) - epoch_us(broker_time)) / 1e6 AS lead_seconds,
        event_time < max(event_time) OVER (
            PARTITION BY device_id
            ORDER BY epoch_us(broker_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS is_overtaken
    FROM {{clean}}
    WHERE device_id IS NOT NULL
)
SELECT
    device_id,
    count(*) AS event_rows,
    list_sort(list(lead_seconds))[ceil(0.5 * count(*))::BIGINT] AS median_lead_seconds,
    max(lead_seconds) AS max_lead_seconds,
    count(*) FILTER (lead_seconds > 120) AS far_ahead,
    count(*) FILTER (is_overtaken) AS out_of_order
FROM timeline
GROUP BY device_id
