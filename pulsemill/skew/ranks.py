"""Exact order statistics for groups of any size, using only Spark expressions.

The first pass builds a histogram of narrow bins per group and uses cumulative counts to find the
bin containing each rank. The second pass counts the values within that bin. An oversized bin is
first subdivided, into thousands of sub-bins per extra pass. Only counts are shuffled, so no group
is ever sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    rint,
    sort_array,
    struct,
    when,
)

from pulsemill.skew import limits
from pulsemill.skew.histograms import band_of
from pulsemill.skew.lookup import Lookup
from pulsemill.workspace import materialize

GROUP_ROWS = "group_rows"
_PARTS_PER_BIN = 4096

# Maps a group's row count to a 1-based rank in ascending order.
Rank = Callable[[Column], Column]


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: Column, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return one row per group with its ``GROUP_ROWS`` count and the value at each named rank.

    Null values are ignored, NaN ranks highest, and an out-of-range rank yields null.
    """
    values_df = df.select(*keys, value.cast("double").alias("number"))
    values_df = values_df.filter("number IS NOT NULL").withColumn(
        "band", band_of(col("number"))
    )
    target_bins = (
        struct(
            lit(name).alias("name"), _bin_at_rank(rank_fn(col(GROUP_ROWS))).alias("bin")
        )
        for name, rank_fn in ranks.items()
    )
    targets_df = (
        _aggregate_bins(values_df, keys, col("band"))
        .groupBy(*keys)
        .agg(_histogram(), F.sum("rows").alias(GROUP_ROWS))
        .select(*keys, GROUP_ROWS, inline(array(*target_bins)))
    )
    has_converged = False
    while not has_converged:
        materialized_df = materialize(
            targets_df.select(*keys, GROUP_ROWS, "name", "bin.*")
        )
        has_converged = materialized_df.filter(
            _is_oversized_bin(materialized_df)
        ).isEmpty()
        targets_df = _refine_target_bins(materialized_df, values_df, keys)
    rank_values = (
        F.max(when(col("name") == name, col("bin.least"))).alias(name) for name in ranks
    )
    return targets_df.groupBy(*keys).agg(
        F.max(GROUP_ROWS).alias(GROUP_ROWS), *rank_values
    )


def _refine_target_bins(
    targets_df: DataFrame, values_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Narrow each target's ``bin`` to a single value, or to a sub-bin if it is oversized."""
    value = col("number")
    bin_min = col("least")
    bin_max = col("most")
    target_lookup = Lookup(
        targets_df.withColumn("band", band_of(bin_min)), (*keys, "band")
    )
    in_bin_df = target_lookup.attach(values_df).filter(value.between(bin_min, bin_max))
    sub_bin = rint((value - bin_min) / (bin_max - bin_min) * _PARTS_PER_BIN)
    target_keys = (*keys, GROUP_ROWS, "name", "rank")
    bins_df = _aggregate_bins(
        in_bin_df,
        target_keys,
        when(_is_oversized_bin(targets_df), sub_bin).otherwise(value),
    )
    return (
        bins_df.groupBy(*target_keys)
        .agg(_histogram())
        .withColumn("bin", _bin_at_rank(col("rank")))
    )


def _is_oversized_bin(targets_df: DataFrame) -> Column:
    exceeds_threshold = col("rows") > limits.get_group_row_threshold(
        targets_df.sparkSession
    )
    return exceeds_threshold & (col("least") < col("most"))


def _aggregate_bins(
    values_df: DataFrame, keys: Sequence[str], label: Column
) -> DataFrame:
    return values_df.groupBy(*keys, label.alias("label")).agg(
        F.min("number").alias("least"),
        F.max("number").alias("most"),
        count("*").alias("rows"),
    )


def _histogram() -> Column:
    return sort_array(collect_list(struct("least", "most", "rows"))).alias("histogram")


def _bin_at_rank(rank: Column) -> Column:
    """Return the ``histogram`` bin containing ``rank`` and the rank within it, or nulls if none."""

    def build_bin_struct(
        relative_rank: Column, bin_min: Column, bin_max: Column, row_count: Column
    ) -> Column:
        schema = "struct<rank: long, least: double, most: double, rows: long>"
        return struct(relative_rank, bin_min, bin_max, row_count).cast(schema)

    def get_bin_if_contains_rank(acc: Column) -> Column:
        return when(acc["rank"] <= acc["rows"], acc)

    def advance(acc: Column, next_bin: Column) -> Column:
        bin_stats = next_bin["least"], next_bin["most"], next_bin["rows"]
        return get_bin_if_contains_rank(acc).otherwise(
            build_bin_struct(acc["rank"] - acc["rows"], *bin_stats)
        )

    initial_state = build_bin_struct(rank, lit(None), lit(None), lit(0))
    return aggregate("histogram", initial_state, advance, get_bin_if_contains_rank)
