-- The typed, valid rows of the relation "source", with their group's statistics and verdict.
SELECT
    *,
    count(*) OVER same_group AS event_rows,
    count(DISTINCT event_id) OVER same_group AS events_per_day,
    min(event_duration) OVER same_group = max(event_duration) OVER same_group AS is_constant,
    if(is_constant, event_duration, avg(event_duration) OVER same_group) AS mean_duration,
    CASE
        WHEN event_rows = 1 THEN NULL
        WHEN NOT bool_and(isfinite(event_duration)) OVER same_group THEN 'NaN'::DOUBLE
        WHEN is_constant THEN 0
        ELSE stddev_samp(event_duration) FILTER (isfinite(event_duration)) OVER same_group
    END AS std_duration,
    isnan(std_duration) OR abs(event_duration - mean_duration) <= 3 * std_duration AS survives
FROM source
WHERE device_type IS NOT NULL AND event_time IS NOT NULL AND event_duration > 0
WINDOW same_group AS (PARTITION BY event_date, device_type)
