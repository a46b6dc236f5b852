WITH present AS (
    SELECT DISTINCT device_type, date_trunc('minute', window_start) AS present_minute
    FROM {{published}}
    WHERE window_start IS NOT NULL
)
SELECT
    device_type,
    present_minute + INTERVAL 1 MINUTE AS gap_start,
    lead(present_minute) OVER (PARTITION BY device_type ORDER BY present_minute) AS gap_end,
    date_diff('minute', gap_start, gap_end) AS missing_minutes
FROM present
QUALIFY missing_minutes >= 1
