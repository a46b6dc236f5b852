"""Change point detection on the published metrics using binary segmentation.

A segment's cost is the sum of squared deviations from its mean. Splitting ``n`` points after the
first ``k`` reduces the cost by ``s**2 * n / (k * (n - k))``, where ``s`` is the sum of the first
``k`` signed deviations. Segments too large for one task are split in Spark using cumulative sums;
the rest are fully segmented within a single task.
"""

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from pulsemill.functions import measures
from pulsemill.operators.series import series_points
from pulsemill.skew import limits
from pulsemill.skew.groups import Groups
from pulsemill.skew.lookup import Lookup
from pulsemill.skew.ordered import Running, with_preceding_aggregates_in_groups
from pulsemill.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEGMENT_KEYS = ("device_type", "segment")
_RESULT_SCHEMA = (
    "device_type string, first long, last long, points long, mean_value double"
)
# Round gains to this many decimals so that floating-point error does not break ties.
_DECIMALS = 12


def level_segments(
    metrics: DataFrame, min_points: int = 30, min_gain: float = 0.5
) -> DataFrame:
    """Split each time series into segments at shifts in its mean.

    A segment is split at the point with the largest cost reduction, the earliest on ties. Both
    sides must have at least ``min_points`` points, and the gain (the reduction as a fraction of
    the cost) must be at least ``min_gain``.
    """
    points = materialize(
        series_points(metrics).select(
            "device_type",
            lit(0).cast("long").alias("segment"),
            unix_micros("window_start").alias("time"),
            col("avg_value").alias("level"),
        )
    )
    small_segments, results = [], []
    while not (
        oversized := Lookup.of(_find_oversized_segments(points), _SEGMENT_KEYS)
    ).is_empty:
        small_segments.append(oversized.exclude(points))
        best_splits = materialize(
            _find_best_splits(oversized.attach(points), min_points, min_gain)
        )
        results.append(
            best_splits.where(col("split").isNull()).drop("segment", "split")
        )
        points = materialize(
            _apply_splits(points, best_splits.where(col("split").isNotNull()))
        )

    local_results = (
        reduce(DataFrame.unionByName, small_segments, points)
        .groupBy(*_SEGMENT_KEYS)
        .applyInPandas(
            lambda segment: _split_fully(segment, min_points, min_gain), _RESULT_SCHEMA
        )
    )
    return reduce(DataFrame.unionByName, results, local_results).select(
        "device_type",
        timestamp_micros("first").alias("first_window"),
        timestamp_micros("last").alias("last_window"),
        "points",
        "mean_value",
    )


def _find_oversized_segments(points: DataFrame) -> DataFrame:
    level = col("level")
    segments = points.groupBy(*_SEGMENT_KEYS).agg(
        count("*").alias("points"),
        measures.mean(level).alias("mean_value"),
        (measures.sample_stddev(level) ** 2 * (count("*") - 1)).alias("cost"),
    )
    return segments.where(
        col("points") > limits.get_group_row_threshold(points.sparkSession)
    )


def _find_best_splits(points: DataFrame, min_points: int, min_gain: float) -> DataFrame:
    """Return one row per segment, with ``split`` as its right side's start time, or null."""
    deviation = col("level") - col("mean_value")
    aggregates = {"left": Running(F.sum, lit(1)), "lead": Running(F.sum, deviation)}
    prefix_sums = with_preceding_aggregates_in_groups(
        Groups.measure(points, _SEGMENT_KEYS), ["time"], aggregates
    )
    size, left_size = col("points"), col("left")
    gain = try_divide(
        col("lead") ** 2 * size, col("cost") * left_size * (size - left_size)
    )
    gain = F.round(gain, _DECIMALS)
    is_valid_split = (least(left_size, size - left_size) >= min_points) & (
        gain >= min_gain
    )
    return prefix_sums.groupBy(*_SEGMENT_KEYS, "points", "mean_value").agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.min(when(is_valid_split, struct(-gain, "time")))["time"].alias("split"),
    )


def _apply_splits(points: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the points of the split segments, using each side's start time as its segment id."""
    segment_id = when(col("time") < col("split"), col("first")).otherwise(col("split"))
    joined = Lookup(splits, _SEGMENT_KEYS).attach(points)
    return joined.withColumn("segment", segment_id).select(*points.columns)


def _split_fully(
    segment: pd.DataFrame, min_points: int, min_gain: float
) -> pd.DataFrame:
    sorted_points = segment.sort_values("time")
    device_type = segment["device_type"].iloc[0]
    pending = [(sorted_points["time"].to_numpy(), sorted_points["level"].to_numpy())]
    results = []
    while pending:
        times, levels = pending.pop()
        if split := _find_best_split(levels, min_points, min_gain):
            pending += [
                (times[:split], levels[:split]),
                (times[split:], levels[split:]),
            ]
        else:
            results.append(
                (device_type, times[0], times[-1], len(levels), levels.mean())
            )
    return pd.DataFrame(results)


def _find_best_split(levels: np.ndarray, min_points: int, min_gain: float) -> int:
    """Return the number of points left of the best split, or 0 if no split qualifies."""
    size = len(levels)
    if size < 2 * min_points or levels.min() == levels.max():
        return 0
    deviations = levels - levels.mean()
    left_sizes = np.arange(min_points, size - min_points + 1)
    left_sums = deviations.cumsum()[left_sizes - 1]
    gains = (
        left_sums**2 * size / ((deviations**2).sum() * left_sizes * (size - left_sizes))
    ).round(_DECIMALS)
    return int(left_sizes[gains.argmax()]) if gains.max() >= min_gain else 0
