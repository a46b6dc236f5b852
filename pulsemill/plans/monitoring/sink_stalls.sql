WITH commits AS (
    SELECT sink_name, committed_at, sum(greatest(until_offset - from_offset, 0))::BIGINT AS taken
    FROM {{commits}}
    GROUP BY sink_name, committed_at
)
SELECT
    sink_name,
    committed_at AS stalled_since,
    lead(committed_at) OVER in_order AS resumed_at,
    date_diff(
        'microsecond',
        committed_at,
        coalesce(resumed_at, (SELECT max(broker_time) FROM {{messages}}))
    ) / 1e6 AS stalled_seconds,
    lead(taken) OVER in_order AS backlog_offsets
FROM commits
WINDOW in_order AS (PARTITION BY sink_name ORDER BY committed_at)
QUALIFY stalled_seconds > 600
