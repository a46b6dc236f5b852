"""Evaluate the trained models on held-out events."""

import math
from collections import Counter
from datetime import datetime, time
from random import Random
from statistics import mean, median, stdev

import numpy as np

from pulsemill.models.anomalies import AnomalyScorer
from pulsemill.models.clusters import cluster_devices
from pulsemill.models.daily_cycle import forecast_day
from pulsemill.models.device_types import TypeClassifier
from pulsemill.models.norms import DurationLimits
from pulsemill.operators.events import clean_messages
from pulsemill.plans import tables
from pulsemill.plans.learning import queries
from pulsemill.schema import POSITION_COLUMNS
from tests.brute_force import group_by_key, is_measured, quantile
from tests.builders import (
    INFINITY,
    NAN,
    timestamp_at,
    event,
    events,
    events_with_durations,
)
from tests.comparison import assert_rows_equal, collect_records, collect_rows

HOLDOUT_START = datetime.combine(queries.HELD_OUT_DAY, time())


def load_stored_events(spark, data_dir):
    return collect_records(tables.stored_events(spark, data_dir))


def is_finite(value):
    return value is not None and math.isfinite(value)


def warm_afternoon_events(days: int) -> list[dict]:
    """Generate events for a slow and a fast device, with mean value 10 before noon and 30 after."""
    rng = Random(5)
    return [
        event(
            device_id=device,
            event_time=timestamp_at(minutes=minute),
            event_duration=median_duration * rng.lognormvariate(0, 0.1),
            value=rng.gauss(30 if minute // 720 % 2 else 10, 1),
        )
        for minute in range(0, days * 1440, 2)
        for device, median_duration in (("slow", 100), ("fast", 10))
    ]


def test_cluster_devices(spark, data_dir):
    valid_rows = [
        row
        for row in load_stored_events(spark, data_dir)
        if row["device_id"] is not None and 0 < (row["event_duration"] or 0) < INFINITY
    ]
    log_durations = {
        device: [math.log(row["event_duration"]) for row in rows]
        for device, rows in group_by_key(
            valid_rows, lambda row: row["device_id"]
        ).items()
        if len(rows) >= 20
    }
    result_rows = collect_rows(queries.cluster_devices(spark, data_dir))
    expected = [
        (device, len(values), mean(values), stdev(values))
        for device, values in log_durations.items()
    ]
    assert_rows_equal([row[:4] for row in result_rows], expected)

    points, labels = np.array([row[2:4] for row in result_rows]), np.array(
        [row[4] for row in result_rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()


def test_identical_devices_share_a_cluster(spark):
    durations = [1.0] * 20 + [NAN]
    rows = [
        row
        for device in ("a", "b", None)
        for row in events_with_durations(durations, device_id=device)
    ]
    clustered_df = cluster_devices(events(spark, rows))
    assert_rows_equal(clustered_df, [("a", 20, 0.0, 0.0, 0), ("b", 20, 0.0, 0.0, 0)])


def test_infer_device_type(spark, data_dir):
    def is_training_row(row):
        return (
            row["device_type"] is not None
            and (row["event_time"] or HOLDOUT_START) < HOLDOUT_START
        )

    splits = group_by_key(load_stored_events(spark, data_dir), is_training_row)
    class_counts = Counter(row["device_type"] for row in splits[True])
    result_df = queries.infer_device_type(spark, data_dir)
    result_rows = collect_rows(result_df)
    expected = [
        tuple(row[column] for column in result_df.columns[:4]) for row in splits[False]
    ]
    assert_rows_equal([row[:4] for row in result_rows], expected)
    assert {row[4] for row in result_rows} <= set(class_counts)
    label_pairs = [row[3:] for row in result_rows if row[3] is not None]
    baseline_accuracy = mean(
        actual == max(class_counts, key=class_counts.get) for actual, _ in label_pairs
    )
    assert (
        mean(actual == predicted for actual, predicted in label_pairs)
        >= baseline_accuracy + 0.2
    )


def test_classifier_predicts_type_for_every_event_without_label_leakage(spark):
    training_rows = events_with_durations([1.0] * 9) + events_with_durations(
        [500.0] * 5, device_id="d2", device_type="", value=90.0
    )
    cases = {
        "known device": (event(device_id="d2", event_duration=None, value=NAN), ""),
        "known measures": (
            event(device_id="new", event_duration=500.0, value=90.0),
            "",
        ),
        "nothing known": (dict.fromkeys(event()) | {"device_type": ""}, "probe"),
    }
    test_df = events(
        spark, [{**row, "event_id": name} for name, (row, _) in cases.items()]
    )
    predictions_df = TypeClassifier.fit(events(spark, training_rows)).predict(test_df)
    expected = [(name, device_type) for name, (_, device_type) in cases.items()]
    assert_rows_equal(predictions_df.select("event_id", "predicted_type"), expected)


def test_forecast_hourly_value(spark, data_dir):
    def get_type_and_hour(row):
        return row["device_type"], row["event_time"].replace(
            minute=0, second=0, microsecond=0
        )

    valid_rows = [
        row
        for row in load_stored_events(spark, data_dir)
        if row["device_type"] is not None
        and row["event_time"]
        and is_finite(row["value"])
    ]
    hourly_groups = group_by_key(valid_rows, get_type_and_hour)
    hourly_means = {
        key: mean(row["value"] for row in rows) for key, rows in hourly_groups.items()
    }
    training_keys = group_by_key(
        (key for key in hourly_means if key[1] < HOLDOUT_START), lambda key: key[0]
    )
    baselines = {
        name: mean(map(hourly_means.get, keys))
        for name, keys in training_keys.items()
        if len(keys) >= 24
    }
    expected_keys = [
        (name, HOLDOUT_START.replace(hour=hour))
        for name in baselines
        for hour in range(24)
    ]

    result_rows = collect_rows(queries.forecast_hourly_value(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in result_rows],
        [(*key, hourly_means.get(key)) for key in expected_keys],
    )
    assert all(is_finite(row[3]) for row in result_rows)
    observed_rows = [row for row in result_rows if row[2] is not None]
    mae = mean(abs(actual - forecast) for _, _, actual, forecast in observed_rows)
    assert mae <= 0.8 * mean(
        abs(actual - baselines[name]) for name, _, actual, _ in observed_rows
    )


def test_forecast_ignores_target_day_and_non_finite_values(spark):
    history = warm_afternoon_events(1)
    target_day = timestamp_at(days=1).date()
    noise = [
        event(value=NAN),
        event(value=-INFINITY),
        event(event_time=timestamp_at(days=1), value=1e6),
    ]
    baseline_df, noisy_df = (
        forecast_day(events(spark, rows), target_day).drop("actual_value")
        for rows in (history, history + noise)
    )
    assert_rows_equal(noisy_df, collect_rows(baseline_df))


def test_learn_duration_limits(spark, data_dir):
    def pinball_loss(duration, limit):
        return 0.95 * max(duration - limit, 0) + 0.05 * max(limit - duration, 0)

    measured_rows = filter(is_measured, load_stored_events(spark, data_dir))
    splits = group_by_key(measured_rows, lambda row: row["event_time"] < HOLDOUT_START)
    global_p95 = quantile([row["event_duration"] for row in splits[True]], 0.95)
    result_rows = [
        row[-3:] for row in collect_rows(queries.learn_duration_limits(spark, data_dir))
    ]
    assert len(result_rows) == len(splits[False])
    assert all(
        too_slow == (duration > limit) for duration, limit, too_slow in result_rows
    )
    assert 0.01 <= mean(too_slow for *_, too_slow in result_rows) <= 0.1
    model_loss = mean(
        pinball_loss(duration, limit) for duration, limit, _ in result_rows
    )
    assert model_loss < mean(
        pinball_loss(duration, global_p95) for duration, *_ in result_rows
    )


def test_duration_limits_are_per_device_with_fallback_for_unknown_devices(spark):
    cases = {
        "slow": event(device_id="slow"),
        "fast": event(device_id="fast"),
        "fast but long": event(device_id="fast", event_duration=1e9),
        "no device": event(device_id=None),
        "new type": event(device_type="new"),
    }
    model = DurationLimits.fit(events(spark, warm_afternoon_events(2)))
    result_df = model.apply(
        events(spark, [{**row, "event_id": name} for name, row in cases.items()])
    )
    limits = dict(collect_rows(result_df.select("event_id", "duration_limit")))
    assert (
        110 < limits["slow"] < 130
        and 11 < limits["fast"] == limits["fast but long"] < 13
    )
    assert 13 < limits["no device"] < INFINITY and 13 < limits["new type"] < INFINITY


def test_anomaly_score_is_conditioned_on_device_and_hour(spark):
    base_event = event(
        device_id="fast",
        event_duration=10.0,
        value=10.0,
        event_time=timestamp_at(hours=6),
    )
    cases = {
        "ordinary": {},
        "no value": {"value": None},
        "new device": {"device_id": "new"},
        "wrong hour": {"value": 30.0},
        "wrong device": {"event_duration": 100.0},
        "not finite": {"value": NAN},
    }
    test_rows = [
        {**base_event, **overrides, "event_id": name}
        for name, overrides in cases.items()
    ]
    scored_df = AnomalyScorer.fit(events(spark, warm_afternoon_events(3))).score(
        events(spark, test_rows)
    )
    scores = dict(collect_rows(scored_df.select("event_id", "anomaly_score")))
    assert max(scores["ordinary"], scores["no value"]) < 1 < scores["new device"] < 4
    assert min(scores["wrong hour"], scores["wrong device"], scores["not finite"]) > 6


def test_score_event_anomalies(spark, any_dir):
    scored_df = queries.score_event_anomalies(spark, any_dir)
    clean_df = clean_messages(tables.messages(spark, any_dir))
    assert_rows_equal(
        scored_df.select(*POSITION_COLUMNS),
        collect_rows(clean_df.select(*POSITION_COLUMNS)),
    )
    scores = [score for (score,) in collect_rows(scored_df.select("anomaly_score"))]
    assert all(0 <= score < INFINITY for score in scores)
    assert 0.5 < median(scores) < 1.5 and mean(score > 4 for score in scores) < 0.1
