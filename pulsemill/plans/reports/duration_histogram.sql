WITH bounds AS (SELECT pow(2, range) AS upper_bound FROM range(1024)),
buckets AS (
    SELECT event_date, device_type, upper_bound, count(*) AS bucket_rows
    FROM {{measured}} ASOF JOIN bounds ON event_duration <= upper_bound
    GROUP BY ALL
)
SELECT
    *,
    sum(bucket_rows) OVER (same_group ORDER BY upper_bound)::BIGINT AS cumulative_rows,
    cumulative_rows / sum(bucket_rows) OVER same_group AS cumulative_share
FROM buckets
WINDOW same_group AS (PARTITION BY event_date, device_type)
