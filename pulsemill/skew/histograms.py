"""Exact order statistics for groups of any size, without sorting or shuffling their rows.

Spark aggregates each group into a histogram, and a task computes the statistic from the histogram
alone. The result is exact unless a rank or bound it depends on falls inside a bin with multiple
distinct values. Spark then splits only those bins in another pass and recomputes the statistic.
Each pass splits a bin into thousands of sub-bins, so even the largest groups need few passes.
"""

import sys
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, rint, signum, var_pop, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pulsemill.skew import distribution, limits
from pulsemill.skew.distribution import BIN_COLUMNS, Distribution
from pulsemill.skew.lookup import Lookup
from pulsemill.workspace import materialize

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(distribution)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

StatisticFn = Callable[[Distribution], Mapping[str, object]]

# Initial bins are log-scaled with a relative width of 1/256, which suits any unit or tail length.
_BANDS_PER_FACTOR_E = 256
_PARTS_PER_BIN = 4096


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    statistic_fn: StatisticFn,
    result_schema: str,
    group_size: Column | None = None,
) -> DataFrame:
    """Compute ``statistic_fn`` exactly over a non-null ``value``, returning one row per group.

    Args:
        df: The input DataFrame, scanned once per pass.
        keys: The grouping columns.
        value: The column to summarize. It must be finite, unless ``statistic_fn`` uses only ranks.
        statistic_fn: Takes a group's :class:`Distribution` and returns the result fields by name.
        result_schema: The schema of those fields, as a DDL string.
        group_size: The row count of each row's group, if known. Small groups then start with one
            bin per distinct value and need no second pass.
    """
    is_small = lit(False)
    if group_size is not None:
        is_small = group_size <= limits.get_group_row_threshold(df.sparkSession)
    values_df = df.select(
        *keys, value.cast("double").alias("number"), is_small.alias("is_small")
    )
    values_df = values_df.withColumn("band", band_of(col("number")))
    bins = _aggregate_bins(
        values_df, keys, when(col("is_small"), col("number")).otherwise(col("band"))
    )
    results = []
    while True:
        evaluated_df = materialize(
            _evaluate_statistic(bins, keys, statistic_fn, result_schema)
        )
        results.append(
            evaluated_df.where(col("answer").isNotNull()).select(*keys, "answer.*")
        )
        pending_bins = evaluated_df.where(col("answer").isNull()).drop("answer")
        coarse_bins = pending_bins.where("too_coarse").withColumn(
            "band", band_of(col("least"))
        )
        coarse_bins = Lookup(
            coarse_bins.select(*keys, "band", "rows", "least", "most"), (*keys, "band")
        )
        if coarse_bins.is_empty:
            return reduce(DataFrame.union, results)
        fine_bins = pending_bins.where(~col("too_coarse")).drop("too_coarse")
        bins = fine_bins.unionByName(_split_bins(coarse_bins, values_df, keys))


def band_of(value: Column) -> Column:
    """Return the label of the value's log-scale bin; labels increase with positive values.

    The 0.25 offset keeps the two signs distinct. Zero, NaN and each infinity get their own label.
    """
    magnitude = rint(log(F.abs(value)) * _BANDS_PER_FACTOR_E)
    return signum(value) * (magnitude + 0.25)


def _aggregate_bins(
    values_df: DataFrame, keys: Sequence[str], *labels: Column
) -> DataFrame:
    bins = values_df.groupBy(*keys, *labels).agg(
        count("*").alias("rows"),
        F.min("number").alias("least"),
        F.max("number").alias("most"),
        avg("number").alias("mean"),
        var_pop("number").alias("variance"),
    )
    return bins.select(*keys, *BIN_COLUMNS)


def _split_bins(
    coarse_bins: Lookup, values_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split each bin into equal-width sub-bins, or by distinct value if it has few enough rows."""
    value = col("number")
    bin_min = col("least")
    bin_max = col("most")
    sub_bin = rint((value - bin_min) / (bin_max - bin_min) * _PARTS_PER_BIN)
    label = when(col("rows") <= _PARTS_PER_BIN, value).otherwise(sub_bin)
    matched_df = coarse_bins.attach(values_df).where(value.between(bin_min, bin_max))
    return _aggregate_bins(
        matched_df, keys, bin_min.alias("parent"), label.alias("label")
    )


def _evaluate_statistic(
    bins: DataFrame, keys: Sequence[str], statistic_fn: StatisticFn, result_schema: str
) -> DataFrame:
    """Return each group's ``answer`` row if exact, else all its bins with ``too_coarse`` flags."""
    result_struct = StructType.fromDDL(result_schema)
    arrow_type = to_arrow_type(result_struct)

    def evaluate_group(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("least")
        dist = Distribution.of_bins(
            *(histogram[name].to_numpy() for name in BIN_COLUMNS)
        )
        with np.errstate(over="ignore", invalid="ignore"):
            result = statistic_fn(dist)
        too_coarse = dist.too_coarse()
        flagged = histogram.append_column("too_coarse", pa.array(too_coarse))
        if too_coarse.any():
            return flagged.append_column("answer", pa.nulls(len(flagged), arrow_type))
        return flagged.slice(0, 1).append_column(
            "answer", pa.array([result], arrow_type)
        )

    schema = (
        bins.schema.toNullable()
        .add("too_coarse", "boolean")
        .add("answer", result_struct)
    )
    return bins.groupBy(*keys).applyInArrow(evaluate_group, schema)
