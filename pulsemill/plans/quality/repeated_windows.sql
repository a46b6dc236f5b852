SELECT
    window_start,
    device_type,
    count(*) AS copies,
    min(avg_value) AS min_value,
    max(avg_value) AS max_value,
    count(DISTINCT [avg_value]) > 1 AS conflicting
FROM {{published}}
GROUP BY window_start, device_type
HAVING count(*) > 1
