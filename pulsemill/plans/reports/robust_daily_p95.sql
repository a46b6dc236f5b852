WITH centred AS (
    SELECT
        *,
        quantile_disc(event_duration, 0.5) OVER same_group AS median_duration,
        abs(event_duration - median_duration) AS distance
    FROM {{measured}}
    WINDOW same_group AS (PARTITION BY event_date, device_type)
    QUALIFY count(DISTINCT event_id) OVER same_group >= 500
),
scaled AS (
    SELECT
        *,
        quantile_disc(distance, 0.5) OVER (PARTITION BY event_date, device_type)
            AS median_deviation,
        distance <= 3 * 1.4826 * median_deviation AS survives
    FROM centred
)
SELECT
    event_date,
    device_type,
    median_duration,
    median_deviation,
    count(*) FILTER (survives) AS surviving_rows,
    count(*) FILTER (NOT survives) AS removed_rows,
    list_sort(list(event_duration) FILTER (survives))[ceil(0.95 * surviving_rows)::BIGINT]
        AS p95_event_duration
FROM scaled
GROUP BY event_date, device_type, median_duration, median_deviation
