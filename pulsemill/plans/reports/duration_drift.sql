WITH measured AS {{measured}},
sides AS (
    SELECT event_date, device_type, event_duration, TRUE AS is_today FROM measured
    UNION ALL
    SELECT event_date + 1, device_type, event_duration, FALSE FROM measured
),
shares AS (
    SELECT
        event_date,
        device_type,
        count(*) FILTER (is_today) OVER pair AS event_rows,
        count(*) FILTER (NOT is_today) OVER pair AS previous_rows,
        count(*) FILTER (is_today) OVER (pair ORDER BY event_duration) / event_rows
            - count(*) FILTER (NOT is_today) OVER (pair ORDER BY event_duration) / previous_rows
            AS difference
    FROM sides
    WINDOW pair AS (PARTITION BY event_date, device_type)
)
SELECT * EXCLUDE (difference), max(abs(difference)) AS distance
FROM shares
WHERE event_rows > 0 AND previous_rows > 0
GROUP BY ALL
