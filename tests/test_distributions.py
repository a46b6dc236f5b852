"""Check iterative outlier trimming and sketch estimates against brute-force results."""

from datetime import date, timedelta
from random import Random

import pytest

from pulsemill.operators import durations, trims, volumes
from pulsemill.operators.drift import daily_drift
from pulsemill.operators.report import ReportRules
from pulsemill.plans import tables
from pulsemill.plans.reports import queries
from tests import brute_force
from tests.brute_force import (
    day_and_type,
    distinct,
    group_by_key,
    is_measured,
    is_reportable,
    quantile,
)
from tests.builders import FIRST_DAY, timestamp_at, event, events, events_with_durations
from tests.comparison import assert_rows_equal, collect_records, collect_rows

NO_MIN_EVENTS_RULES = ReportRules(min_events=1)


def group_stored_events(spark, data_dir, predicate):
    return group_by_key(
        filter(predicate, collect_records(tables.stored_events(spark, data_dir))),
        day_and_type,
    )


def get_durations(rows):
    return [row["event_duration"] for row in rows]


def sample_distributions():
    rng = Random(3)
    return {
        "ladder": [1.0] * 40 + [10.0**power for power in range(1, 40)],
        "heavy tail": [rng.paretovariate(1) for _ in range(3000)],
        "narrow": [1000 + rng.lognormvariate(0, 1) / 1000 for _ in range(3000)],
        "ties": [float(rng.choice([1, 2, 2, 2, 3, 50])) for _ in range(200)],
        "constant": [0.1] * 30,
        "pair": [1.0, 2.0],
    }


def distribution_events(spark):
    rows = (
        row
        for name, sample in sample_distributions().items()
        for row in events_with_durations(sample, device_type=name)
    )
    return events(spark, rows)


def test_sigma_clip_converges_for_all_distributions(spark, any_limits):
    expected = [
        (FIRST_DAY, name, *brute_force.sigma_clip(sample))
        for name, sample in sample_distributions().items()
    ]
    assert max(row[2] for row in expected) == 39
    assert_rows_equal(
        trims.sigma_clip(distribution_events(spark), NO_MIN_EVENTS_RULES), expected
    )


def test_robust_percentile_is_exact_for_all_distributions(spark, any_limits):
    expected = []
    for name, sample in sample_distributions().items():
        median = quantile(sample, 0.5)
        mad = quantile([abs(value - median) for value in sample], 0.5)
        inliers = [value for value in sample if abs(value - median) <= 3 * 1.4826 * mad]
        counts = len(inliers), len(sample) - len(inliers)
        expected.append(
            (FIRST_DAY, name, median, mad, *counts, quantile(inliers, 0.95))
        )
    assert_rows_equal(
        trims.robust_percentile(distribution_events(spark), NO_MIN_EVENTS_RULES),
        expected,
    )


def test_trim_sensitivity_is_exact_for_all_distributions(spark, tight_limits):
    expected = []
    for name, sample in sample_distributions().items():
        for sigmas in (1, 4):
            inliers = brute_force.trim_outliers(sample, sigmas)
            lower, upper = min(inliers), max(inliers)
            counts = (
                sum(x < lower for x in sample),
                sum(x > upper for x in sample),
                len(inliers),
            )
            expected.append((FIRST_DAY, name, sigmas, *counts, quantile(inliers, 0.95)))
    assert_rows_equal(
        trims.trim_sensitivity(distribution_events(spark), (1, 4), NO_MIN_EVENTS_RULES),
        expected,
    )


def test_confidence_bounds_cover_true_percentile_and_are_null_for_small_samples(spark):
    rng = Random(6)
    rows = [
        row
        for group in range(60)
        for row in events_with_durations(
            [rng.uniform(0, 100) for _ in range(300)], device_type=str(group)
        )
    ]
    rows += events_with_durations(range(1, 21))
    result_df = trims.percentile_confidence(
        events(spark, rows), rules=NO_MIN_EVENTS_RULES
    )
    bounds = {
        name: (lower, upper) for _, name, _, lower, _, upper in collect_rows(result_df)
    }
    assert bounds.pop("probe") == (17.0, None)
    assert sum(lower <= 95 <= upper for lower, upper in bounds.values()) >= 0.9 * 60


def test_iterative_sigma_clipping(spark, any_dir):
    expected = [
        (*key, *brute_force.sigma_clip(get_durations(rows)))
        for key, rows in group_stored_events(spark, any_dir, is_measured).items()
        if distinct(rows, "event_id") >= 500
    ]
    assert expected
    assert_rows_equal(queries.iterative_sigma_clipping(spark, any_dir), expected)


@pytest.mark.parametrize("any_dir", ["large_dir", "odd_dir"], indirect=True)
def test_rolling_week_p95(spark, any_dir):
    groups = group_stored_events(spark, any_dir, is_measured)
    result_rows = collect_rows(queries.rolling_week_p95(spark, any_dir))
    assert sorted(row[:2] for row in result_rows) == sorted(groups)
    for day, device_type, days_present, week_rows, percentile in result_rows:
        daily_groups = [
            groups.get((day - timedelta(days_ago), device_type), [])
            for days_ago in range(7)
        ]
        week_durations = get_durations(row for rows in daily_groups for row in rows)
        assert (days_present, week_rows) == (
            sum(map(bool, daily_groups)),
            len(week_durations),
        )
        assert (
            quantile(week_durations, 0.94)
            <= percentile
            <= quantile(week_durations, 0.96)
        )


@pytest.mark.parametrize("any_dir", ["large_dir", "odd_dir"], indirect=True)
def test_approx_distinct_counts(spark, any_dir):
    groups = group_stored_events(spark, any_dir, is_reportable)
    all_rows = [row for rows in groups.values() for row in rows]
    groups |= group_by_key(all_rows, lambda row: (None, row["device_type"]))
    result_rows = collect_rows(queries.approx_distinct_counts(spark, any_dir))
    assert_rows_equal(
        [row[:3] for row in result_rows],
        [(*key, len(rows)) for key, rows in groups.items()],
    )
    for day, device_type, _, *estimates in result_rows:
        exact_counts = [
            distinct(groups[day, device_type], column)
            for column in ("event_id", "device_id")
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_daily_sketches_estimate_counts_over_date_range(spark):
    rows = [
        event(event_id=f"e{n // 2}", device_id=None, event_time=timestamp_at(days=n))
        for n in range(8)
    ]
    sketches_df = volumes.daily_sketches(events(spark, rows))
    estimates_df = volumes.estimate_range(
        sketches_df, date(2024, 1, 2), date(2024, 1, 5)
    )
    assert_rows_equal(estimates_df, [("probe", 4, 3, 0)])


def test_sketch_based_min_events_filter_is_exact_at_threshold(spark):
    sizes = (499, 500, 501, 511, 512, 513, 5000)
    rows = [
        row
        for size in sizes
        for row in events_with_durations([1.0] * size, device_type=str(size)) * 2
    ]
    eligible_df = trims.trim_sensitivity(events(spark, rows), limits=[3]).select(
        "device_type"
    )
    assert_rows_equal(eligible_df, [(str(size),) for size in sizes if size >= 500])


def test_histogram_buckets_are_exact_near_powers_of_two(spark):
    bounds = {
        1e-9: 1.0,
        2.0: 2.0,
        2.0000000000000004: 4.0,
        2.0**29: 2.0**29,
        2.0**50 + 1: 2.0**51,
    }
    histogram_df = durations.log2_histogram(
        events(spark, events_with_durations(bounds))
    )
    expected = [(bound, 1, n, n / 5) for n, bound in enumerate(bounds.values(), 1)]
    assert_rows_equal(histogram_df.drop("event_date", "device_type"), expected)


def test_drift_compares_only_consecutive_days(spark):
    samples_by_day = {0: [1, 2], 1: [1, 1, 2, 2], 2: [3], 3: [1, 3, 3, 9], 5: [1]}
    rows = [
        row
        for day, sample in samples_by_day.items()
        for row in events_with_durations(sample, event_time=timestamp_at(days=day))
    ]
    drift_df = daily_drift(events(spark, rows)).drop("event_date", "device_type")
    assert_rows_equal(drift_df, [(4, 2, 0.0), (1, 4, 1.0), (4, 1, 0.25)])


def test_drift_is_detected_within_single_dense_bucket(spark, any_limits):
    steps_by_day = {0: range(300), 1: range(100, 400), 2: range(400, 500)}
    rows = [
        row
        for day, steps in steps_by_day.items()
        for row in events_with_durations(
            [1000 + step / 1e6 for step in steps], event_time=timestamp_at(days=day)
        )
    ]
    drift_df = daily_drift(events(spark, rows)).drop("event_date", "device_type")
    assert_rows_equal(drift_df, [(300, 300, 1 / 3), (100, 300, 1.0)])
