"""Tests for the daily report: rules on small groups, accuracy on large groups and CSV output."""

import csv
import math
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from pulsemill.functions.times import timestamp_literal
from pulsemill.jobs.report import run_daily_report
from pulsemill.operators.events import encode_events, filter_by_dates
from pulsemill.operators.report import (
    ReportRules,
    daily_report,
    count_exclusions,
    flag_outliers,
)
from pulsemill.operators.trims import percentile_confidence
from pulsemill.plans import tables
from pulsemill.sources.topics import FolderTopic
from pulsemill.streaming import refresh
from pulsemill.streaming.running import await_query
from pulsemill.streaming.sinks import Sink
from tests import brute_force
from tests.builders import (
    FIRST_DAY,
    INFINITY,
    NAN,
    timestamp_at,
    event,
    events,
    events_with_durations,
)
from tests.comparison import assert_rows_equal, collect_records, collect_rows

NO_MIN_EVENTS_RULES = ReportRules(min_events=0)


def floats_up_to(last: int) -> list[float]:
    return [float(number) for number in range(1, last + 1)]


# Maps each device type to its input rows and its expected percentile and event counts
# (before and after outlier trimming), ignoring the min_events threshold.
GROUP_CASES = {
    "at the gate": (events_with_durations(floats_up_to(500)), (475.0, 500, 500)),
    "under the gate": (events_with_durations(floats_up_to(499)), (475.0, 499, 499)),
    "counted before the trim": (
        events_with_durations([*floats_up_to(499), 1e6]),
        (475.0, 500, 499),
    ),
    "low outlier": (events_with_durations([1000.0] * 499 + [1.0]), (1000.0, 500, 499)),
    "repeats count once": (
        events_with_durations(floats_up_to(499)) * 2,
        (475.0, 499, 499),
    ),
    "repeats weigh fully": (
        events_with_durations(floats_up_to(500)) + events_with_durations([500.0]) * 100,
        (500.0, 500, 500),
    ),
    "one version survives": (
        events_with_durations(floats_up_to(500)) + events_with_durations([1e6]),
        (475.0, 500, 500),
    ),
    "null id": (
        events_with_durations(floats_up_to(499))
        + events_with_durations([500.0], event_id=None),
        (475.0, 499, 499),
    ),
    "invalid durations": (
        events_with_durations([*floats_up_to(497), 0.0, -1.0, None]),
        (473.0, 497, 497),
    ),
    "too few for an outlier": (events_with_durations([1.0] * 9 + [1e6]), (1e6, 10, 10)),
    "enough for an outlier": (events_with_durations([1.0] * 10 + [1e6]), (1.0, 11, 10)),
    "one NaN": (
        events_with_durations([*floats_up_to(498), 1e6, NAN]),
        (475.0, 500, 500),
    ),
    "many NaN": (
        events_with_durations([*floats_up_to(400), *[INFINITY] * 50, *[NAN] * 50]),
        (NAN, 500, 500),
    ),
    "many infinite": (
        events_with_durations([*floats_up_to(400), *[INFINITY] * 90, *[NAN] * 10]),
        (INFINITY, 500, 500),
    ),
    "constant fraction": (events_with_durations([0.1] * 500), (0.1, 500, 500)),
    "single": (events_with_durations([1.0]), None),
    "no time": (
        events_with_durations(
            floats_up_to(500), event_time=None, event_timestamp="2024"
        ),
        None,
    ),
    None: (events_with_durations(floats_up_to(500)), None),
}


@pytest.fixture
def stored(spark):
    labeled_rows = (
        {**row, "device_type": name}
        for name, (rows, _) in GROUP_CASES.items()
        for row in rows
    )
    return events(spark, labeled_rows)


@pytest.mark.parametrize(
    "rules", [NO_MIN_EVENTS_RULES, ReportRules()], ids=["ungated", "standard"]
)
def test_report_rules(stored, any_limits, rules):
    expected = [
        (FIRST_DAY, name, *stats)
        for name, (_, stats) in GROUP_CASES.items()
        if stats and stats[1] >= rules.min_events
    ]
    assert_rows_equal(daily_report(stored, rules), expected)


def test_custom_rules_set_percentile_column_name(spark):
    rules = ReportRules(percentile=0.999, sigmas=1, min_events=10, zone="Asia/Tokyo")
    report_df = daily_report(
        events(
            spark,
            events_with_durations(floats_up_to(10), event_time=timestamp_at(hours=20)),
        ),
        rules,
    )
    assert report_df.columns[2] == "p99_9_event_duration"
    assert_rows_equal(report_df, [(timestamp_at(days=1).date(), "probe", 8.0, 10, 6)])


@pytest.mark.parametrize("rule", [{"percentile": 95}, {"percentile": 0}, {"sigmas": 0}])
def test_invalid_rules_are_rejected(rule):
    with pytest.raises(ValueError):
        ReportRules(**rule)


def test_flag_outliers_classifies_durations(spark):
    rows = events_with_durations([1.0, *[100.0] * 40, 200.0]) + [
        event(device_type="rare")
    ]
    flagged_df = (
        flag_outliers(events(spark, rows))
        .select("event_duration", "verdict")
        .distinct()
    )
    assert_rows_equal(
        flagged_df, [(1.0, "low"), (100.0, "kept"), (200.0, "high"), (1.5, "single")]
    )


def test_exclusions_account_for_every_row(stored):
    totals = dict(
        collect_rows(count_exclusions(stored).groupBy("outcome").sum("event_rows"))
    )
    assert sum(totals.values()) == stored.count()
    del totals["used"], totals["low_volume"]
    assert totals == {"no_time": 500, "bad_duration": 3, "no_type": 500, "outlier": 3}


def test_large_group_percentile_is_exact(spark, large_dir):
    events_df = tables.stored_events(spark, large_dir).repartition(7)
    rows = filter(brute_force.is_reportable, collect_records(events_df))
    groups = brute_force.group_by_key(rows, brute_force.day_and_type)
    report_rows = collect_rows(daily_report(events_df))
    assert report_rows
    for day, device_type, percentile, event_count, _ in report_rows:
        group = groups[day, device_type]
        inliers = brute_force.trim_outliers([row["event_duration"] for row in group])
        assert percentile == sorted(inliers)[math.ceil(95 * len(inliers) / 100) - 1]
        assert event_count == brute_force.distinct(group, "event_id")


def test_large_group_percentile_is_independent_of_other_groups(spark, root, any_limits):
    def build_daily_events(day, num_rows):
        return spark.range(1, num_rows + 1).select(
            col("id").cast("string").alias("event_id"),
            *(lit("probe").alias(name) for name in ("device_id", "device_type")),
            *(
                (1000 + col("id") / 2**20).alias(name)
                for name in ("event_duration", "value")
            ),
            timestamp_literal(timestamp_at(days=day)).alias("event_time"),
        )

    group_df = build_daily_events(0, 30_000)
    topic = FolderTopic(f"{root}/topic")
    sink = Sink.under(root, "report")
    all_events_df = group_df.union(build_daily_events(1, 200_000))
    is_new = col("event_id").endswith("7")
    topic.publish(encode_events(group_df.filter(is_new)))
    await_query(
        refresh.start_report_refresh(
            topic.stream(spark), all_events_df.filter(~is_new), sink
        )
    )
    reports = map(
        daily_report,
        (group_df, all_events_df, filter_by_dates(all_events_df, [FIRST_DAY])),
    )
    for report_df in (*reports, refresh.read_refreshed_report(spark, sink)):
        assert min(collect_rows(report_df))[2] == 1000 + 28_500 / 2**20


def test_confidence_interval_contains_reported_percentile_of_untrimmed_group(spark):
    events_df = events(
        spark, events_with_durations([*floats_up_to(474), *[1e6] * 25, NAN])
    )
    assert_rows_equal(daily_report(events_df), [(FIRST_DAY, "probe", 1e6, 500, 500)])
    assert_rows_equal(
        percentile_confidence(events_df), [(FIRST_DAY, "probe", 500, 465.0, 1e6, 1e6)]
    )


def test_job_prints_preview_and_overwrites_single_sorted_csv(spark, root, capsys):
    device_types = ["z", 'a,"b"', " padded ", "", "Z", "débit"]
    rows = [
        row
        for day in (1, 0)
        for name in device_types
        for row in events_with_durations(
            [1.0, 2.0], device_type=name, event_time=timestamp_at(days=day)
        )
    ]
    events(spark, rows).drop("event_time").write.parquet(f"{root}/events")

    assert run_daily_report(spark, f"{root}/events", f"{root}/report").isEmpty()
    report_df = run_daily_report(
        spark, f"{root}/events", f"{root}/report", NO_MIN_EVENTS_RULES
    )

    (csv_path,) = Path(root, "report").glob("*.csv")
    header, *lines = csv.reader(csv_path.read_text(encoding="utf-8").splitlines())
    assert header == report_df.columns
    days = ("2024-01-01", "2024-01-02")
    assert lines == [
        [day, name, "2.0", "2", "2"] for day in days for name in sorted(device_types)
    ]
    stdout = capsys.readouterr().out
    assert "p95_event_duration: double" in stdout and "débit" in stdout
