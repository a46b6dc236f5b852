"""Tests that streaming output tables are unaffected by batch size, restarts and batch replay."""

import math
from dataclasses import replace
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from pulsemill.operators.events import clean_events
from pulsemill.operators.offsets import latest_offsets
from pulsemill.operators.report import ReportRules
from pulsemill.plans import tables
from pulsemill.plans.sql import load_equivalent_sql
from pulsemill.plans.streams import queries
from pulsemill.skew import limits
from pulsemill.sources.tables import read_table
from pulsemill.sources.topics import FolderTopic
from pulsemill.sources.versioned import VersionedTable
from pulsemill.streaming import alerts, metrics, refresh, subscriptions, upserts, views
from pulsemill.streaming.ingest import IngestJob
from pulsemill.streaming.running import await_query
from pulsemill.streaming.sinks import CheckpointMismatchError, Sink
from tests import brute_force
from tests.builders import (
    COMMIT_LOG_SCHEMA,
    timestamp_at,
    event,
    events,
    events_with_durations,
    messages,
    payload,
    settings,
    table,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_records,
    collect_rows,
)
from tests.costs import counted_work
from tests.faults import delete_last_commit

pytestmark = pytest.mark.usefixtures("few_state_stores")


@pytest.fixture
def sink(root):
    return Sink.under(root, "view")


@pytest.fixture
def topic(root):
    return FolderTopic(f"{root}/topic")


@pytest.fixture
def run_with_stops(spark, sink, topic):
    """Return a helper that runs a query once per batch, replaying the previous batch on restart."""

    def run(start_query, batches, after_each=lambda: None):
        for batch in batches:
            topic.deliver(batch)
            await_query(start_query(topic.stream(spark), sink))
            after_each()
            delete_last_commit(sink)

    return run


@pytest.fixture
def lagging_partition(spark, odd_dir):
    """Split the edge-case topic into two batches that overlap in time to simulate partition lag."""
    messages_df = tables.messages(spark, odd_dir)
    is_lagging = col("partition_id") == 0
    return [messages_df.filter(~is_lagging), messages_df.filter(is_lagging)]


def build_message_batches(spark, *batches):
    return [
        messages(spark, payloads, 100 * index) for index, payloads in enumerate(batches)
    ]


def bind_history(history_df, start_query, *args):
    return lambda stream, sink: start_query(stream, history_df, sink, *args)


@pytest.mark.parametrize(
    ("view", "query"),
    [
        (views.INGEST_RATES, queries.ingest_rate_and_errors),
        (views.LATEST_READINGS, queries.stream_device_state),
        (views.DAILY_STATISTICS, queries.stream_daily_stats),
        (views.SILENCES, queries.stream_silent_devices),
    ],
)
def test_incremental_views_match_sql(
    spark, odd_dir, sink, run_with_stops, lagging_partition, view, query
):
    run_with_stops(view.start, lagging_partition)
    assert_matches_sql(view.read(spark, sink), load_equivalent_sql(query), odd_dir)


def test_upserts_match_sql_after_compaction(
    spark, odd_dir, sink, run_with_stops, lagging_partition
):
    start_query = bind_history(
        tables.stored_events(spark, odd_dir), upserts.start_event_upserts
    )
    run_with_stops(
        start_query, lagging_partition, upserts.get_target_table(spark, sink).compact
    )
    reference_sql = load_equivalent_sql(queries.upsert_stream_events)
    assert_matches_sql(
        upserts.read_upserted_events(spark, sink), reference_sql, odd_dir
    )


def test_upserts_preserve_existing_duplicates_and_null_id_rows(
    spark, sink, topic, any_limits
):
    history_df = events(
        spark, [event(event_id=event_id) for event_id in ("a", "b", "kept", None) * 2]
    )
    unchanged_rows = [("kept", 2.0, "stored"), (None, 2.0, "stored")] * 2

    def upsert_duplicated_batch(event_ids, value, first_offset):
        payloads = [payload(event_id=event_id, value=value) for event_id in event_ids]
        batch_df = messages(spark, payloads + [None], first_offset)
        topic.deliver(batch_df.union(batch_df))
        await_query(upserts.start_event_upserts(topic.stream(spark), history_df, sink))

    def read_target():
        return upserts.read_upserted_events(spark, sink).select(
            "event_id", "value", "origin"
        )

    upsert_duplicated_batch([], None, 0)
    assert_rows_equal(
        read_target(), unchanged_rows + [("a", 2.0, "stored"), ("b", 2.0, "stored")] * 2
    )
    upsert_duplicated_batch(["a", "new", None, None], 3.0, 100)
    common_rows = [
        *unchanged_rows,
        ("a", 3.0, "updated"),
        *[(None, 3.0, "inserted")] * 4,
    ]
    expected = [*common_rows, ("new", 3.0, "inserted"), *[("b", 2.0, "stored")] * 2]
    assert_rows_equal(read_target(), expected)
    upserts.get_target_table(spark, sink).compact()
    assert_rows_equal(read_target(), expected)
    upsert_duplicated_batch(["b", "new", None], 4.0, 200)
    last_batch_rows = [
        ("b", 4.0, "updated"),
        ("new", 4.0, "inserted"),
        *[(None, 4.0, "inserted")] * 2,
    ]
    assert_rows_equal(read_target(), common_rows + last_batch_rows)


@pytest.mark.parametrize(("broadcast_bytes", "passes"), [("1000", 4), ("1000000", 6)])
def test_reading_upserts_has_bounded_scan_count(
    spark, sink, topic, broadcast_bytes, passes
):
    num_stored, num_incoming = 500, 300
    event_ids = [
        "e0",
        *(f"new{number}" if number % 50 else None for number in range(1, num_incoming)),
    ]
    topic.deliver(
        messages(spark, [payload(event_id=event_id) for event_id in event_ids])
    )
    history_df = events(spark, events_with_durations([1.0] * num_stored))
    await_query(upserts.start_event_upserts(topic.stream(spark), history_df, sink))
    with settings(spark, {limits.BROADCAST_BYTES_KEY: broadcast_bytes}), counted_work(
        spark
    ) as task_metrics:
        assert (
            len(collect_rows(upserts.read_upserted_events(spark, sink)))
            == num_stored + num_incoming - 1
        )
    assert (
        num_stored + num_incoming
        < task_metrics.rows_read
        < 2 * num_stored + (passes + 0.1) * num_incoming
    )


def test_refresh_recomputes_only_groups_with_new_events(spark, sink, run_with_stops):
    history_rows = [
        row
        for day in range(3)
        for row in events_with_durations([1.0, 2.0], event_time=timestamp_at(days=day))
    ]
    start_query = bind_history(
        events(spark, history_rows),
        refresh.start_report_refresh,
        ReportRules(min_events=2),
    )
    batches = build_message_batches(
        spark,
        [
            payload(event_id="a", event_duration=7.0),
            payload(event_id="b", device_type="new"),
        ],
        [payload(event_id="a"), payload(device_type="new"), payload(device_type=None)],
        [b"not json"],
    )
    run_with_stops(start_query, batches)
    assert_rows_equal(
        refresh.read_refreshed_report(spark, sink),
        [
            (timestamp_at().date(), "probe", 7.0, 3, 3, True),
            (timestamp_at().date(), "new", 1.5, 2, 2, True),
            (timestamp_at(days=1).date(), "probe", 2.0, 2, 2, False),
            (timestamp_at(days=2).date(), "probe", 2.0, 2, 2, False),
        ],
    )


def test_alert_is_emitted_once_and_does_not_change_baseline(
    spark, sink, run_with_stops
):
    start_query = bind_history(
        events(spark, events_with_durations([9.0, 10.0, 11.0])),
        alerts.start_outlier_alerts,
    )
    slow, at_threshold, fast = (
        payload(event_duration=duration) for duration in (500, 13, 6)
    )
    run_with_stops(
        start_query, build_message_batches(spark, [slow, at_threshold], [fast])
    )
    alerts_df = read_table(spark, sink.path).select("message_offset", "z_score")
    assert_rows_equal(alerts_df, [(0, 490.0), (100, -4.0)])


def test_inactivity_gap_is_recorded_while_open_and_then_closed(
    spark, sink, run_with_stops
):
    snapshots = []
    batches = build_message_batches(
        spark,
        [(timestamp_at(), payload()), (timestamp_at(minutes=30), None)],
        [(timestamp_at(minutes=31), None)],
        [(timestamp_at(minutes=40), payload(event_duration=-1))],
    )
    view = views.SILENCES
    run_with_stops(
        view.start,
        batches,
        lambda: snapshots.append(collect_rows(view.read(spark, sink))),
    )
    assert snapshots == [
        [],
        [("d1", timestamp_at(), None, 1860.0)],
        [("d1", timestamp_at(), timestamp_at(minutes=40), 2400.0)],
    ]


def test_late_messages_shorten_split_and_retract_closed_inactivity_gaps(
    spark, sink, run_with_stops
):
    def build_device_messages(**minutes_by_device):
        return [
            (timestamp_at(minutes=minute), payload(device_id=device_id))
            for device_id, minutes in minutes_by_device.items()
            for minute in minutes
        ]

    batches = build_message_batches(
        spark,
        build_device_messages(
            shortened=[0, 100], split=[0, 100], withdrawn=[0, 50, 100]
        ),
        build_device_messages(shortened=[90], split=[60], withdrawn=[75]),
    )
    run_with_stops(views.SILENCES.start, batches)
    expected = [
        ("shortened", 0, 90),
        ("split", 0, 60),
        ("split", 60, 100),
        ("withdrawn", 0, 50),
    ]
    assert_rows_equal(
        views.SILENCES.read(spark, sink).drop("silent_seconds"),
        [
            (device_id, timestamp_at(minutes=start), timestamp_at(minutes=end))
            for device_id, start, end in expected
        ],
    )


def test_failure_between_inactivity_table_writes_loses_no_activity(spark, sink, topic):
    def process_messages_at(*minutes):
        topic.deliver(
            messages(
                spark, [(timestamp_at(minutes=minute), payload()) for minute in minutes]
            )
        )
        await_query(views.SILENCES.start(topic.stream(spark), sink))

    def fail_after_first_upsert(table, changes, version):
        if completed_upserts:
            raise OSError("made-up failure")
        completed_upserts.append(original_upsert(table, changes, version))

    process_messages_at(20, 70)
    completed_upserts = []
    original_upsert = VersionedTable.upsert
    with patch.object(VersionedTable, "upsert", fail_after_first_upsert):
        with pytest.raises(StreamingQueryException):
            process_messages_at(45)
    rows_before_failure = [
        ("d1", timestamp_at(minutes=20), timestamp_at(minutes=70), 3000.0)
    ]
    assert_rows_equal(views.SILENCES.read(spark, sink), rows_before_failure)
    process_messages_at(0)
    assert_rows_equal(views.SILENCES.read(spark, sink), [])


def test_deduplicates_across_restart(spark, sink, run_with_stops):
    null_id_payload = payload(event_id=None, value=3.0)
    batches = build_message_batches(
        spark,
        [payload(value=0.0), null_id_payload],
        [
            payload(value=-0.0),
            null_id_payload,
            payload(value=6.0),
            payload(event_time=timestamp_at(180)),
        ],
    )
    run_with_stops(views.DEDUPLICATED_AVERAGES.start, batches)
    assert_rows_equal(
        views.DEDUPLICATED_AVERAGES.read(spark, sink),
        [((timestamp_at(), timestamp_at(60)), "probe", 4, 3.0)],
    )


@pytest.mark.parametrize(
    ("view", "expected"),
    [
        (
            views.SLIDING_AVERAGES,
            [
                (
                    (timestamp_at(minutes=n - 4), timestamp_at(minutes=n + 1)),
                    "probe",
                    2,
                    3.0,
                    2.0,
                    4.0,
                )
                for n in range(5)
            ],
        ),
        (
            views.WINDOW_PERCENTILES,
            [((timestamp_at(), timestamp_at(minutes=5)), "probe", 2, 9.0, 2)],
        ),
    ],
)
def test_open_windows_resume_from_checkpoint(
    spark, sink, run_with_stops, view, expected
):
    second_batch = [
        payload(device_id="d2", value=4.0),
        payload(event_time=timestamp_at(minutes=7)),
    ]
    run_with_stops(
        view.start,
        build_message_batches(spark, [payload(event_duration=9.0)], second_batch),
    )
    assert_rows_equal(view.read(spark, sink), expected)


def test_session_spans_exact_five_minute_gap_across_restart(
    spark, sink, run_with_stops
):
    batches = build_message_batches(
        spark,
        [payload(event_time=timestamp_at(0))],
        [
            payload(event_time=timestamp_at(300)),
            payload(event_time=timestamp_at(600.001)),
        ],
        [payload(event_time=timestamp_at(1020), device_id=None)],
    )
    run_with_stops(views.DEVICE_SESSIONS.start, batches)
    assert_rows_equal(
        views.DEVICE_SESSIONS.read(spark, sink),
        [("d1", timestamp_at(0), timestamp_at(300), 2, 3.0)],
    )


def test_restarted_subscriber_resumes_from_checkpoint(spark, sink, topic):
    for first_offset in (0, 4):
        topic.deliver(messages(spark, [b"1", b"22", None, b"4444"], first_offset))
        offsets_df = latest_offsets(
            topic.positions(spark), timestamp_at(first_offset + 2)
        )
        await_query(
            views.PARTITION_TOTALS.start(
                subscriptions.stream_from(topic, offsets_df, sink), sink
            )
        )
    assert_rows_equal(views.PARTITION_TOTALS.read(spark, sink), [(0, 2, 7, 6, 11)])


def test_takeover_writes_each_pending_event_exactly_once(spark, sink, topic):
    topic.deliver(messages(spark, [payload()] * 4))
    commit_log = [
        ("events", 0, 0, 0, 2, timestamp_at()),
        ("events", 1, 0, 2, 3, None),
        ("metrics", 0, 0, 0, 4, timestamp_at()),
    ]
    for _ in range(2):
        await_query(
            subscriptions.start_takeover(
                topic, table(spark, COMMIT_LOG_SCHEMA, commit_log), sink
            )
        )
        delete_last_commit(sink)
    assert_rows_equal(
        read_table(spark, sink.path),
        [(0, offset, *event().values()) for offset in (2, 3)],
    )


def test_metrics_takeover_finalizes_only_open_windows(
    spark, sink, topic, run_with_stops
):
    committed = [(0, 1.0), (70, 2.0), (190, 3.0)]
    skipped = (70, 100.0)
    committed_after_gap = (75, 4.0)
    pending = [(5, 100.0), (80, 6.0), (240, 7.0)]
    batches = (
        [
            payload(event_time=timestamp_at(second), value=value)
            for second, value in batch
        ]
        for batch in (
            [*committed, skipped, committed_after_gap, *pending],
            [(360, 8.0)],
        )
    )
    offset_ranges = [
        (0, 3, timestamp_at()),
        (1, 2, timestamp_at()),
        (4, 5, timestamp_at()),
        (5, 7, None),
    ]
    commit_log_df = table(
        spark,
        COMMIT_LOG_SCHEMA,
        [("metrics", n, 0, *entry) for n, entry in enumerate(offset_ranges)],
    )
    run_with_stops(
        lambda _, sink: metrics.start_metrics_takeover(topic, commit_log_df, sink),
        build_message_batches(spark, *batches),
    )
    expected = [
        ((timestamp_at(60), timestamp_at(120)), "probe", 2, 1, 4.0),
        ((timestamp_at(180), timestamp_at(240)), "probe", 1, 0, 3.0),
    ]
    assert_rows_equal(read_table(spark, sink.path), expected)


def test_single_read_returns_corrected_unchanged_and_new_windows(
    spark, sink, run_with_stops
):
    first_batch = [(0, 1.0), (60, 5.0), (120, None), (299, 0.0)]
    batches = (
        [
            payload(event_time=timestamp_at(second), value=value)
            for second, value in batch
        ]
        for batch in (first_batch, [(59, 3.0), (300, 0.0)], [])
    )
    view, snapshots = views.CORRECTED_METRICS, []

    def capture_snapshot():
        snapshots.append(
            sorted(
                collect_rows(view.read(spark, sink).select("window.start", "avg_value"))
            )
        )

    run_with_stops(view.start, build_message_batches(spark, *batches), capture_snapshot)
    corrected = [
        (timestamp_at(0), 2.0),
        (timestamp_at(60), 5.0),
        (timestamp_at(120), None),
    ]
    assert snapshots == [
        [(timestamp_at(0), 1.0), (timestamp_at(60), 5.0)],
        corrected,
        corrected,
    ]


@pytest.mark.parametrize("view", [views.PARTITION_TOTALS, views.SLIDING_AVERAGES])
def test_existing_sink_rejects_new_or_mismatched_checkpoint(
    spark, root, sink, topic, view
):
    topic.deliver(messages(spark, [payload()] * 3))
    other_sink = Sink.under(root, "other")
    for target_sink in (sink, other_sink):
        await_query(view.start(topic.stream(spark), target_sink))
    for checkpoint in (f"{root}/new", other_sink.checkpoint):
        with pytest.raises(CheckpointMismatchError):
            view.start(topic.stream(spark), replace(sink, checkpoint=checkpoint))


def pre_epoch_batches(spark):
    """Return a batch of synthetic pre-1970 events and a later batch that closes their windows."""
    timestamps = ("1970-01-01T00:00:00+01:00", "0002-01-01T00:00:00Z")
    return build_message_batches(
        spark, [payload(event_timestamp=ts) for ts in timestamps], [payload()]
    )


@pytest.mark.parametrize(
    ("view", "start", "windows"),
    [
        (views.DEDUPLICATED_AVERAGES, "window.start", 1),
        (views.SLIDING_AVERAGES, "window.start", 5),
        (views.WINDOW_PERCENTILES, "window.start", 1),
        (views.DEVICE_SESSIONS, "session_start", 1),
    ],
)
def test_pre_epoch_windows_are_written_once(
    spark, sink, run_with_stops, view, start, windows
):
    run_with_stops(view.start, pre_epoch_batches(spark))
    times = (datetime(1969, 12, 31, 23), datetime(2, 1, 1))
    expected = [
        (time - timedelta(minutes=offset),)
        for time in times
        for offset in range(windows)
    ]
    assert_rows_equal(view.read(spark, sink).select(start), expected)


def test_pre_epoch_metric_windows_stay_aligned_for_custom_duration(spark, root, topic):
    job = IngestJob(root, window="17 minutes")
    epoch = datetime(1970, 1, 1)
    window_size = timedelta(minutes=17)
    for batch in pre_epoch_batches(spark):
        topic.deliver(batch)
        job.run(topic.stream(spark))
    times = (datetime(1969, 12, 31, 23), datetime(2, 1, 1))
    expected = [(time - (time - epoch) % window_size, 2.0) for time in times]
    assert_rows_equal(
        job.read_metrics(spark).select("window.start", "avg_value"), expected
    )


def test_stream_window_p95(spark, any_dir):
    def get_group_key(row):
        return (
            row["event_time"] - (row["event_time"] - timestamp_at()) % window_size,
            row["device_type"],
        )

    window_size = timedelta(minutes=5)
    records = collect_records(clean_events(tables.messages(spark, any_dir)))
    watermark = max(row["event_time"] for row in records) - timedelta(minutes=2)
    groups = brute_force.group_by_key(records, get_group_key)
    actual = collect_rows(queries.stream_window_p95(spark, any_dir))
    closed_windows = [
        (*key, len(rows))
        for key, rows in groups.items()
        if key[0] + window_size <= watermark
    ]
    assert_rows_equal([row[:3] for row in actual], closed_windows)
    for window_start, device_type, _, percentile, device_count in actual:
        rows = groups[window_start, device_type]
        candidates = brute_force.approx_quantile_candidates(
            [row["event_duration"] for row in rows], 0.95
        )
        assert percentile in candidates or (
            math.isnan(percentile) and math.isnan(candidates[-1])
        )
        assert device_count == pytest.approx(
            brute_force.distinct(rows, "device_id"), rel=0.05
        )
