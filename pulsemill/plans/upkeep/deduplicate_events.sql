SELECT * EXCLUDE (event_date)
FROM {{stored}}
QUALIFY event_id IS NULL OR row_number() OVER (
    PARTITION BY event_id
    ORDER BY
        event_time DESC NULLS LAST, event_duration DESC NULLS LAST, value DESC NULLS LAST,
        device_id DESC NULLS LAST, device_type DESC NULLS LAST, event_timestamp DESC NULLS LAST
) = 1
