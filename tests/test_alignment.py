"""Edge-case tests for as-of joins and resampling."""

from pulsemill.operators.alignment import resample, with_last_readings
from pulsemill.skew import limits
from tests.builders import (
    INFINITY,
    NAN,
    LOW_LIMITS_CONF,
    timestamp_at,
    event,
    events,
    settings,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.costs import counted_work


def test_asof_join_uses_latest_finite_reading_and_breaks_ties_by_max(spark, any_limits):
    readings = [
        (10, 1.0),
        (20, 3.0),
        (20, 2.0),
        (30, NAN),
        (30, None),
        (900_000, 9.0),
    ] * 10
    rows = [
        event(event_time=timestamp_at(second), value=value)
        for second, value in readings
    ]
    rows += [
        event(device_type="beam", event_time=timestamp_at(time))
        for time in (9, 10, 20, 20, 899_999)
    ]
    rows += [
        event(device_id=None, device_type=device_type)
        for device_type in ("probe", "beam")
    ]
    rows += [
        event(device_id="D1", device_type="beam"),
        event(device_type="beam", event_time=None),
    ]
    result_df = with_last_readings(events(spark, rows), "beam", {"heat": "probe"})
    expected = [
        ("d1", timestamp_at(9), None, None),
        ("d1", timestamp_at(10), 1.0, timestamp_at(10)),
        *[("d1", timestamp_at(20), 3.0, timestamp_at(20))] * 2,
        ("d1", timestamp_at(899_999), 3.0, timestamp_at(20)),
        (None, timestamp_at(10), None, None),
        ("D1", timestamp_at(10), None, None),
    ]
    assert_rows_equal(
        result_df.select("device_id", "event_time", "heat", "heat_time"), expected
    )


def test_resample_interpolates_gaps_up_to_five_minutes_across_midnight(spark):
    readings = [
        (-90, 0.0),
        (210, 8.0),
        (210, 12.0),
        (210, 12.0),
        (510.000001, 5.0),
        (540, 7.0),
    ]
    rows = [
        event(event_time=timestamp_at(second), value=value)
        for second, value in readings + [(600, NAN)]
    ]
    expected = [
        (timestamp_at(60 * minute), 3.0 + 2 * minute, 300.0) for minute in range(-1, 4)
    ]
    result_df = resample(events(spark, rows)).drop("device_id", "device_type")
    assert_rows_equal(result_df, [*expected, (timestamp_at(540), 7.0, 0.0)])


def test_resample_ignores_duplicates_and_invalid_rows(spark, any_limits):
    readings = [
        (0, 0.0),
        (0, -0.0),
        (0, 3.0),
        (0, 3.0),
        (0, 6.0),
        (10, 9.0),
        (30, 6.0),
        (90, 8.0),
    ]
    rows = [
        event(device_id=device_id, event_time=timestamp_at(second), value=value)
        for device_id in ["calm"] + ["chatty"] * 20
        for second, value in readings
    ]
    invalid_rows = [
        event(event_time=timestamp_at(), value=value)
        for value in (None, NAN, INFINITY, -INFINITY)
    ]
    invalid_rows += [
        event(event_time=timestamp_at(), **{name: None})
        for name in ("device_id", "device_type")
    ]
    invalid_rows += [event(event_time=None)]
    grid = [(timestamp_at(), 3.0, 0.0), (timestamp_at(60), 7.0, 60.0)]
    expected = [
        (device_id, "probe", *point)
        for device_id in ("calm", "chatty")
        for point in grid
    ]
    assert_rows_equal(resample(events(spark, rows + invalid_rows)), expected)
    assert_rows_equal(resample(events(spark, invalid_rows)), [])
    assert_rows_equal(resample(events(spark, [])), [])


def test_resample_shuffles_each_reading_once(spark):
    events_df = events(
        spark, [event(event_time=timestamp_at(second)) for second in range(1200)]
    )
    with counted_work(spark) as metrics:
        assert len(collect_rows(resample(events_df))) == 20
    assert 1200 <= metrics.rows_shuffled < 1400


def test_resample_distributes_skewed_timestamp_across_tasks(spark):
    skewed_df = events(
        spark,
        [event(event_time=timestamp_at(), value=float(value)) for value in range(1001)],
    )
    conf = {**LOW_LIMITS_CONF, limits.BROADCAST_BYTES_KEY: "1000"}
    with settings(spark, conf), counted_work(spark) as metrics:
        assert_rows_equal(
            resample(skewed_df), [("d1", "probe", timestamp_at(), 500.0, 0.0)]
        )
    assert 0 < metrics.busiest_task < 250
