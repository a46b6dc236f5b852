WITH taken AS (
    SELECT
        messages.partition_id,
        count(*) FILTER (sink_name = 'events') > 0 AS by_events,
        count(*) FILTER (sink_name = 'metrics') > 0 AS by_metrics
    FROM {{messages}} AS messages
    LEFT JOIN {{commits}} AS commits
        ON commits.partition_id = messages.partition_id
        AND from_offset <= message_offset AND message_offset < until_offset
    GROUP BY messages.partition_id, message_offset
)
SELECT
    partition_id,
    count(*) FILTER (by_events AND by_metrics) AS in_both,
    count(*) FILTER (by_events AND NOT by_metrics) AS events_only,
    count(*) FILTER (by_metrics AND NOT by_events) AS metrics_only,
    count(*) FILTER (NOT by_events AND NOT by_metrics) AS in_neither
FROM taken
GROUP BY partition_id
