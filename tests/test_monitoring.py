"""Test edge cases in the monitoring checks for offsets, late events and metric time series."""

import math
import statistics
from random import Random

from pulsemill.operators import (
    latency,
    lateness,
    level_shifts,
    offsets,
    sensors,
    series,
)
from pulsemill.operators.events import clean_messages
from pulsemill.plans import tables
from pulsemill.plans.monitoring.queries import window_level_shifts
from tests import brute_force
from tests.builders import (
    COMMIT_LOG_SCHEMA,
    MESSAGES_SCHEMA,
    timestamp_at,
    event,
    events,
    messages,
    metrics,
    payload,
    table,
)
from tests.comparison import assert_rows_equal, collect_records


def topic(spark, arrivals):
    return table(
        spark,
        MESSAGES_SCHEMA,
        [(0, offset, timestamp_at(second), None) for offset, second in arrivals],
    )


def commit_log(spark, commits):
    rows = (
        (
            sink,
            batch_id,
            0,
            start_offset,
            end_offset,
            None if second is None else timestamp_at(second),
        )
        for batch_id, (sink, start_offset, end_offset, second) in enumerate(commits)
    )
    return table(spark, COMMIT_LOG_SCHEMA, rows)


def events_arriving_at(spark, times):
    rows = [
        (timestamp_at(arrival_time), payload(event_time=timestamp_at(event_time)))
        for arrival_time, event_time in times
    ]
    return clean_messages(messages(spark, rows))


def expected_segments(metrics_df):
    valid_rows = [
        row
        for row in collect_records(metrics_df)
        if row["window"][0]
        and row["avg_value"] is not None
        and math.isfinite(row["avg_value"])
    ]
    for device_type, rows in brute_force.group_by_key(
        valid_rows, lambda row: row["device_type"]
    ).items():
        points = sorted(
            (start, statistics.mean(row["avg_value"] for row in window_rows))
            for start, window_rows in brute_force.group_by_key(
                rows, lambda row: row["window"][0]
            ).items()
        )
        for segment in brute_force.split_at_change_points(points):
            starts, values = zip(*segment)
            yield device_type, starts[0], starts[-1], len(values), statistics.mean(
                values
            )


def test_offset_gaps_of_any_size_are_detected(spark):
    messages_df = topic(spark, [(4095, 0), (4096, 1), (4098, 2), (2**50, 3)])
    assert_rows_equal(
        offsets.offset_gaps(messages_df),
        [
            (0, 4097, 4097, 1, timestamp_at(1), timestamp_at(2)),
            (0, 4099, 2**50 - 1, 2**50 - 4099, timestamp_at(2), timestamp_at(3)),
        ],
    )


def test_consumer_lag_includes_out_of_order_arrivals_up_to_commit_time(spark):
    messages_df = topic(spark, [(5, 100), (9, 10), (20, 200_000)])
    commits_df = commit_log(
        spark, [("events", 0, 6, second) for second in (9, 10, 100, 200_000, None)]
    )
    lag_df = offsets.consumer_lag(messages_df, commits_df).select(
        "batch_id", "end_offset", "offset_lag"
    )
    assert_rows_equal(lag_df, [(0, None, 0), (1, 10, 4), (2, 10, 4), (3, 21, 15)])


def test_ongoing_stall_is_measured_to_latest_message(spark):
    commits = [("events", 0, 2, 0), ("events", 2, 7, 601), ("events", 7, 9, None)]
    commits_df = commit_log(spark, [*commits, ("metrics", 0, 9, 1400)])
    assert_rows_equal(
        offsets.sink_stalls(topic(spark, [(0, 0), (9, 2000)]), commits_df),
        [
            ("events", timestamp_at(0), timestamp_at(601), 601.0, 5),
            ("events", timestamp_at(601), None, 1399.0, None),
        ],
    )


def test_overlapping_empty_and_very_large_offset_ranges(spark):
    messages_df = topic(
        spark, [(offset, 0) for offset in (0, 62, 63, 64, 65, 200, 2**45)]
    )
    commits_df = commit_log(
        spark,
        [
            ("events", 62, 65, 30),
            ("events", 63, 64, 10),
            ("events", 65, 65, 1),
            ("events", 201, 199, 1),
            ("events", 0, 300, None),
            ("metrics", 64, 2**62, -5),
        ],
    )
    assert_rows_equal(offsets.sink_coverage(messages_df, commits_df), [(0, 1, 2, 3, 1)])
    assert_rows_equal(
        latency.processing_latency(messages_df, commits_df),
        [
            ("events", timestamp_at(), 3, 70 / 3, 30.0),
            ("metrics", timestamp_at(), 4, -5.0, -5.0),
        ],
    )


def test_window_closes_exactly_at_watermark_delay_for_later_batches_only(spark):
    events_df = events_arriving_at(
        spark, [(0, 180), (19, 5), (20, 5), (20, 6), (20, 60)]
    )
    assert_rows_equal(
        lateness.watermark_losses(events_df, delays=[60, 120, 121]),
        [(60, 5, 3, 2), (120, 5, 2, 1), (121, 5, 0, 0)],
    )


def test_simultaneous_arrivals_are_not_counted_as_out_of_order(spark):
    events_df = events_arriving_at(spark, [(0, 121), (0, 120), (1, 121), (2, 0)])
    assert_rows_equal(
        lateness.audit_clock_skew(events_df), [("d1", 4, 120.0, 121.0, 1, 1)]
    )


def test_event_is_late_only_after_allowed_lateness_is_exceeded(spark):
    timeliness_df = lateness.window_timeliness(
        events_arriving_at(spark, [(180, 0), (180.000001, 59)])
    )
    assert_rows_equal(timeliness_df.select("on_time_events", "late_events"), [(1, 1)])


def test_window_gaps_span_days_and_count_null_averages_as_present(spark):
    metrics_df = metrics(spark, [(minute, None, None) for minute in (0, 0, 1, 3, 5000)])
    assert_rows_equal(
        series.window_gaps(metrics_df),
        [
            (None, timestamp_at(minutes=2), timestamp_at(minutes=3), 1),
            (None, timestamp_at(minutes=4), timestamp_at(minutes=5000), 4996),
        ],
    )


def test_baseline_lookback_is_exactly_30_minutes_across_midnight(spark):
    baseline = [(minute, float(minute % 2)) for minute in range(-30, -20)]
    cases = {"in reach": [*baseline, (0, 9.0)], "too far": [*baseline, (1, 9.0)]}
    rows = [
        (minute, name, value)
        for name, points in cases.items()
        for minute, value in points
    ]
    stddev = statistics.stdev(value for _, value in baseline)
    alerts_df = series.level_alerts(metrics(spark, rows))
    assert_rows_equal(alerts_df, [("in reach", timestamp_at(), 9.0, 10, 0.5, stddev)])


def test_stuck_runs_are_merged_across_buckets(spark, any_limits):
    runs = [(1.0, 9), (2.0, 10), (3.0, 1), (2.0, 150), (0.0, 11), (1.0, 2)]
    values = [value for value, length in runs for _ in range(length)]
    rows = [
        event(event_time=timestamp_at(second), value=value)
        for second, value in enumerate(values)
    ]
    result_df = sensors.stuck_runs(events(spark, rows * 3)).drop(
        "device_id", "device_type"
    )
    assert_rows_equal(
        result_df,
        [
            (timestamp_at(9), timestamp_at(18), 2.0, 10),
            (timestamp_at(20), timestamp_at(169), 2.0, 150),
            (timestamp_at(170), timestamp_at(180), 0.0, 11),
        ],
    )


def test_only_biased_sensor_is_flagged_regardless_of_event_volume(spark):
    biases = {"a": 0, "b": 0, "c": 0, "chatty": 6}
    rows = [
        event(
            device_id=device,
            event_time=timestamp_at(hours=hour),
            value=float(hour + bias),
        )
        for hour in range(12)
        for device, bias in biases.items()
        for _ in range(1 + bias)
    ]
    constant_rows = [{**row, "device_type": "alike", "value": 0.1} for row in rows]
    flagged_df = sensors.peer_offsets(events(spark, rows + constant_rows)).filter(
        "miscalibrated"
    )
    expected = [("chatty", 6.0)]
    assert_rows_equal(flagged_df.select("device_id", "mean_offset"), expected)


def test_level_segments_with_ties_steps_and_noise(spark, any_limits):
    rng = Random(4)
    cases = {
        "stairs": [rng.gauss(4 ** (minute // 50), 0.5) for minute in range(200)],
        "tie": [0.0] * 40 + [1.0] + [2.0] * 40,
        "too short to split": [0.0] * 30 + [9.0] * 29,
        "just long enough": [0.0] * 30 + [9.0] * 30,
        "constant": [0.1] * 100,
        None: [rng.random() for _ in range(100)],
    }
    rows = [
        (3 * n, name, value)
        for name, values in cases.items()
        for n, value in enumerate(values)
    ]
    metrics_df = metrics(spark, rows)
    assert_rows_equal(
        level_shifts.level_segments(metrics_df), expected_segments(metrics_df)
    )


def test_window_level_shifts(spark, odd_dir):
    expected = expected_segments(tables.window_history(spark, odd_dir))
    assert_rows_equal(window_level_shifts(spark, odd_dir), expected)
