"""Time alignment of irregular sensor readings using as-of joins and resampling."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)

from pulsemill.functions.measures import is_finite
from pulsemill.functions.times import (
    DAY,
    MINUTE,
    period_index,
    seconds,
    seconds_between,
)
from pulsemill.operators.events import filter_valid_time
from pulsemill.schema import SENSOR_KEYS
from pulsemill.skew import limits
from pulsemill.skew.groups import Groups
from pulsemill.skew.ordered import (
    Running,
    with_preceding_aggregates,
    with_preceding_aggregates_in_groups,
)
from pulsemill.workspace import materialize

# Rows are counted per hash bucket (cell), as counting per period would shuffle nearly every row.
_CELLS_PER_TASK = 16


def with_last_readings(
    events: DataFrame, event_type: str, readings: Mapping[str, str]
) -> DataFrame:
    """As-of join events of one type to the latest readings from their device's other sensors.

    Runs in a single pass over each device's events, with skewed devices split into slices.
    Readings with the same timestamp as the event are included, and ties go to the largest value.
    Non-finite readings are ignored, and events without a device get null readings.

    Args:
        events: The event table. Rows without a time are ignored.
        event_type: The device type of the events to return.
        readings: Maps each output column to its source device type. A matching ``_time`` column
            is also added.
    """
    device_type = col("device_type")
    is_target = col("is_wanted")
    is_valid = col("device_id").isNotNull() & is_finite(col("value"))
    base_columns = ("event_id", "device_id", "event_time", "value")
    timeline = (
        filter_valid_time(events)
        .select(
            *base_columns, "device_type", (device_type == event_type).alias("is_wanted")
        )
        .filter(is_target | (device_type.isin(*readings.values()) & is_valid))
        .withColumn("event_id", when(is_target, col("event_id")))
    )
    latest_aggs = {
        name: Running(
            F.max, when(device_type == source_type, struct("event_time", "value"))
        )
        for name, source_type in readings.items()
    }
    devices = Groups.measure(timeline, ["device_id"])
    aligned = with_preceding_aggregates_in_groups(
        devices, ["event_time", "is_wanted"], latest_aggs
    )
    reading_columns = (
        col(name)[field].alias(name + suffix)
        for name in readings
        for field, suffix in (("value", ""), ("event_time", "_time"))
    )
    return aligned.filter(is_target).select(*base_columns, *reading_columns)


def resample(
    events: DataFrame, step: timedelta = MINUTE, max_gap: timedelta = 5 * MINUTE
) -> DataFrame:
    """Resample each sensor every ``step``, linearly interpolating gaps of up to ``max_gap``.

    Grid points inside longer gaps are omitted. Rows with the same sensor and timestamp are merged
    into the mean of their distinct finite values. Only the first and last reading of each period
    affect the result, so high-volume sensors are reduced to those before the periods are sorted.
    """
    valid = (
        events.select(*SENSOR_KEYS, "event_time", "value")
        .dropna()
        .filter(is_finite(col("value")))
    )
    periods = materialize(_get_period_boundary_readings(valid, step))
    period = col("period")
    previous_aggs = {"before": Running(F.max, col("last"))}
    day = period_index(col("after.event_time"), DAY)
    start = col("before.event_time")
    end = col("after.event_time")
    grid_time = col("grid_time")
    gap = seconds_between(start, end)
    can_interpolate = gap <= max_gap.total_seconds()
    is_observed = grid_time == end
    first_period = when(can_interpolate, period_index(start, step) + 1).otherwise(
        period
    )
    weight = seconds_between(start, grid_time) / gap
    interpolated = col("before.value") * (1 - weight) + col("after.value") * weight
    return (
        with_preceding_aggregates(
            periods, SENSOR_KEYS, ["period"], [day], previous_aggs
        )
        .withColumn("point", explode(sequence(first_period, period)))
        .withColumn("grid_time", timestamp_seconds(col("point") * seconds(step)))
        .filter(is_observed | can_interpolate)
        .select(
            *SENSOR_KEYS,
            "grid_time",
            when(is_observed, col("after.value"))
            .otherwise(interpolated)
            .alias("grid_value"),
            when(is_observed, 0.0).otherwise(gap).alias("gap_seconds"),
        )
    )


def _get_period_boundary_readings(df: DataFrame, step: timedelta) -> DataFrame:
    """Return the first (``after``) and ``last`` reading per sensor and ``period``.

    Deduplication, averaging per timestamp and boundary selection share one shuffle and one sort.
    Periods too large for one task, e.g. due to a stuck clock, use multi-stage aggregation instead.
    """
    period = period_index(col("event_time"), step)
    value = col("value")

    def aggregate_boundaries(readings: DataFrame) -> DataFrame:
        reading = struct("event_time", "value")
        by_period = readings.groupBy(*SENSOR_KEYS, "period")
        return by_period.agg(
            F.min(reading).alias("after"), F.max(reading).alias("last")
        )

    num_buckets = _CELLS_PER_TASK * limits.get_shuffle_partitions(df.sparkSession)
    bucket = pmod(xxhash64(*SENSOR_KEYS, period), lit(num_buckets))
    groups = Groups.measure(df.withColumn("cell", bucket), ["cell"])
    time_window = Window.partitionBy(*SENSOR_KEYS, "period", "event_time")
    boundaries = aggregate_boundaries(
        groups.small.repartition(*SENSOR_KEYS, period)
        .withColumn("period", period)
        .withColumn(
            "is_repeat", value.eqNullSafe(lag(value).over(time_window.orderBy(value)))
        )
        .filter(~col("is_repeat"))
        .withColumn("value", avg(value).over(time_window))
    )
    if groups.large is None:
        return boundaries
    skewed_readings = (
        groups.large.groupBy(*SENSOR_KEYS, "event_time")
        .agg(expr("avg(DISTINCT value)").alias("value"))
        .withColumn("period", period)
    )
    return boundaries.unionByName(aggregate_boundaries(skewed_readings))
