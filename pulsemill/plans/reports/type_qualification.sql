WITH days AS (
    SELECT device_type, event_date, count(DISTINCT event_id) AS volume
    FROM {{valid}}
    WHERE device_type IS NOT NULL
    GROUP BY ALL
),
streaks AS (
    SELECT device_type, count(*) AS length
    FROM (
        SELECT
            device_type,
            event_date - row_number() OVER (PARTITION BY device_type ORDER BY event_date)::INT
                AS streak
        FROM days
        WHERE volume >= 500
    )
    GROUP BY device_type, streak
)
SELECT
    device_type,
    count(*) AS days_seen,
    count(*) FILTER (volume >= 500) AS days_passed,
    min(volume) AS min_volume,
    max(volume) AS max_volume,
    (SELECT coalesce(max(length), 0) FROM streaks WHERE streaks.device_type = days.device_type)
        AS longest_streak,
    count(*) FILTER (volume >= 500 AND event_date BETWEEN '2025-03-31' AND '2025-04-02') = 3
        AS every_day
FROM days
GROUP BY device_type
