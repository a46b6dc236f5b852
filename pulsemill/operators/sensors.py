"""Detection of miscalibrated and stuck sensors, whose readings distort the averages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    floor,
    lag,
    lead,
    sqrt,
    stddev_samp,
    when,
)

from pulsemill.functions.measures import is_finite, mean
from pulsemill.functions.times import HOUR, period_index
from pulsemill.operators.events import valid_events
from pulsemill.schema import SENSOR_KEYS
from pulsemill.skew.groups import SLICE, Groups
from pulsemill.skew.lookup import Lookup
from pulsemill.skew.ranks import GROUP_ROWS, values_at_ranks
from pulsemill.workspace import materialize

_PEER_KEYS = ("device_type", "hour")


def peer_offsets(
    events: DataFrame,
    min_peers: int = 3,
    min_hours: int = 12,
    max_std_errors: float = 4,
) -> DataFrame:
    """Return each sensor's mean offset from the hourly median of the other sensors of its type.

    Sensors are compared by their hourly means, so each has equal weight regardless of reporting
    rate, and a faulty one cannot distort the median. A sensor is ``miscalibrated`` if its absolute
    mean offset exceeds ``max_std_errors`` standard errors.
    """
    readings = (
        valid_events(events)
        .dropna(subset=list(SENSOR_KEYS))
        .filter(is_finite(col("value")))
    )
    hour = period_index(col("event_time"), HOUR).alias("hour")
    hourly_means = materialize(
        readings.groupBy(*SENSOR_KEYS, hour).agg(mean(col("value")).alias("level"))
    )
    # A leave-one-out median needs the two middle ranks among the peers, and the rank after each.
    ranks = {
        "low": lambda sensor_count: floor(sensor_count / 2),
        "above_low": lambda sensor_count: floor(sensor_count / 2) + 1,
        "high": lambda sensor_count: ceil(sensor_count / 2),
        "above_high": lambda sensor_count: ceil(sensor_count / 2) + 1,
    }
    level = col("level")

    def get_peer_value(rank: str) -> Column:
        return when(level <= col(rank), col(f"above_{rank}")).otherwise(col(rank))

    peer_stats = values_at_ranks(hourly_means, _PEER_KEYS, level, ranks)
    offset = level - (get_peer_value("low") + get_peer_value("high")) / 2
    return (
        Lookup.of(peer_stats.filter(col(GROUP_ROWS) > max(min_peers, 1)), _PEER_KEYS)
        .attach(hourly_means)
        .groupBy(*SENSOR_KEYS)
        .agg(
            count("*").alias("hours"),
            avg(offset).alias("mean_offset"),
            (stddev_samp(offset) / sqrt(count("*"))).alias("standard_error"),
        )
        .filter(col("hours") >= min_hours)
        .withColumn(
            "miscalibrated",
            F.abs("mean_offset") > max_std_errors * col("standard_error"),
        )
    )


def stuck_runs(events: DataFrame, min_readings: int = 10) -> DataFrame:
    """Return the runs in which a sensor reports one value at least ``min_readings`` times in a row.

    Rows with the same sensor, time and value count as one reading. Runs are detected within slices
    of a sensor's readings and then merged across slice boundaries.
    """
    order_by = ["event_time", "value"]
    readings = (
        events.select(*SENSOR_KEYS, *order_by).dropna().filter(is_finite(col("value")))
    )
    partial_runs = _runs_within_slices(
        Groups.measure(readings, SENSOR_KEYS).in_slices(order_by), order_by
    )
    has_min_readings = col("readings") >= min_readings
    return _merge_partial_runs(
        partial_runs.filter(has_min_readings | col("at_edge"))
    ).filter(has_min_readings)


def _runs_within_slices(readings: DataFrame, order_by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*SENSOR_KEYS, SLICE).orderBy(*order_by)
    same_value = col("value").eqNullSafe(lag("value").over(window))
    same_time = col("event_time").eqNullSafe(lag("event_time").over(window))
    flagged = readings.withColumns(
        {
            "starts_run": ~same_value,
            "is_copy": same_value & same_time,
            "ends_slice": lead("value").over(window).isNull(),
        }
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        flagged.withColumn("piece", count_if("starts_run").over(cumulative_window))
        .groupBy(*SENSOR_KEYS, SLICE, "piece")
        .agg(
            F.min("event_time").alias("run_start"),
            F.max("event_time").alias("run_end"),
            F.min("value").alias("stuck_value"),
            count_if(~col("is_copy")).alias("readings"),
            ((col("piece") == 1) | bool_or("ends_slice")).alias("at_edge"),
        )
    )


def _merge_partial_runs(partial_runs: DataFrame) -> DataFrame:
    # Only the first and last run of each slice go to the sensor's shared window partition (null
    # "lane"); interior runs stay partitioned by slice.
    keyed_runs = partial_runs.withColumn("lane", when(~col("at_edge"), col(SLICE)))
    window = Window.partitionBy(*SENSOR_KEYS, "lane").orderBy(SLICE, "piece")
    same_value = col("stuck_value").eqNullSafe(lag("stuck_value").over(window))
    continues_run = (col("piece") == 1) & same_value
    # Duplicates of a reading may fall on both sides of a slice boundary.
    shares_reading = continues_run & (col("run_start") == lag("run_end").over(window))
    return (
        keyed_runs.withColumns(
            {"starts_run": ~continues_run, "shares_reading": shares_reading}
        )
        .withColumn("run", count_if("starts_run").over(window))
        .groupBy(*SENSOR_KEYS, "lane", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.min("stuck_value").alias("stuck_value"),
            (F.sum("readings") - count_if("shares_reading")).alias("readings"),
        )
        .drop("lane", "run")
    )
