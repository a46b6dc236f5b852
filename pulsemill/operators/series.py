"""Checks on the published metrics, treated as one time series per device type, including null."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    sequence,
    stddev_samp,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

from pulsemill.functions import measures
from pulsemill.functions.times import DAY, MINUTE, to_micros, period_index, seconds
from pulsemill.skew.ordered import Running, with_preceding_aggregates

# Size of the time buckets that partition a series for alerting, as a multiple of the baseline.
_BASELINES_PER_BUCKET = 24


def series_points(metrics: DataFrame) -> DataFrame:
    """Return one finite ``avg_value`` per type and ``window_start``, averaging duplicates."""
    window_start = col("window.start")
    level = col("avg_value")
    return (
        metrics.filter(window_start.isNotNull() & measures.is_finite(level))
        .groupBy("device_type", window_start.alias("window_start"))
        .agg(measures.mean(level).alias("avg_value"))
    )


def find_duplicate_windows(metrics: DataFrame) -> DataFrame:
    """Return duplicated windows, e.g. after a lost checkpoint, and flag conflicting values."""
    row_count = count("*")
    non_null_count = count("avg_value")
    min_value = F.min("avg_value")
    max_value = F.max("avg_value")
    return (
        metrics.groupBy(col("window.start").alias("window_start"), "device_type")
        .agg(
            row_count.alias("copies"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            (
                (non_null_count > 0)
                & ((non_null_count < row_count) | (min_value != max_value))
            ).alias("conflicting"),
        )
        .filter(col("copies") > 1)
    )


def window_gaps(metrics: DataFrame) -> DataFrame:
    """Return the ranges of minutes missing between consecutive windows of a device type."""
    minute = col("minute")
    prev_minute = col("previous")
    published_minutes = (
        metrics.select(
            "device_type", period_index(col("window.start"), MINUTE).alias("minute")
        )
        .filter(minute.isNotNull())
        .distinct()
    )
    day = floor(minute / (DAY // MINUTE))
    with_previous = with_preceding_aggregates(
        published_minutes,
        ["device_type"],
        ["minute"],
        [day],
        {"previous": Running(F.max, minute)},
    )
    return with_previous.filter(minute - prev_minute > 1).select(
        "device_type",
        timestamp_seconds((prev_minute + 1) * seconds(MINUTE)).alias("gap_start"),
        timestamp_seconds(minute * seconds(MINUTE)).alias("gap_end"),
        (minute - prev_minute - 1).alias("missing_minutes"),
    )


def level_alerts(
    metrics: DataFrame,
    baseline: timedelta = timedelta(minutes=30),
    sigmas: float = 3,
    min_points: int = 10,
) -> DataFrame:
    """Return the points that are outliers relative to their trailing ``baseline`` window."""
    level = col("avg_value")
    time = unix_micros("window_start")
    # Partition each series into time buckets. Points near the end of a bucket are replicated to
    # the next one to complete its baselines.
    bucket_size = baseline * _BASELINES_PER_BUCKET
    source_bucket = period_index(col("window_start"), bucket_size)
    last_bucket = period_index(
        timestamp_micros(time + to_micros(baseline)), bucket_size
    )
    baseline_window = (
        Window.partitionBy("device_type", "stretch")
        .orderBy("time")
        .rangeBetween(-to_micros(baseline), -1)
    )
    with_baseline = (
        series_points(metrics)
        .withColumns(
            {"time": time, "stretch": explode(sequence(source_bucket, last_bucket))}
        )
        .withColumns(
            {
                "baseline_points": count(level).over(baseline_window),
                "baseline_mean": avg(level).over(baseline_window),
                "baseline_std": stddev_samp(level).over(baseline_window),
                "varies": F.min(level).over(baseline_window)
                < F.max(level).over(baseline_window),
            }
        )
    )
    has_baseline = (col("baseline_points") >= min_points) & col("varies")
    is_inlier = measures.within_sigmas(
        level, col("baseline_mean"), col("baseline_std"), sigmas
    )
    alerts = with_baseline.filter(
        (col("stretch") == source_bucket) & has_baseline & ~is_inlier
    )
    return alerts.drop("time", "stretch", "varies")
