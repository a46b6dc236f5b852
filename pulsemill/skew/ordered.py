"""Window operations over ordered groups that avoid sorting a large group in a single task.

Each group is split into consecutive slices. Each slice is processed independently, prefixed with
a carry-in row that holds the aggregates of all preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, spark_partition_id

from pulsemill.skew.groups import SLICE, Groups

_IS_ROW = "_is_row"
_SOURCE = "_source"


class Running(NamedTuple):
    """An aggregate that can merge its own partial results, such as ``F.sum``, and its input."""

    fold: Callable[[str], Column]
    of: Column

    @classmethod
    def at_greatest(cls, max_col: str, value: Column) -> "Running":
        """Build an aggregate that takes ``value`` from the row with the running max ``max_col``.

        Unlike ``max`` over a struct, this pair of aggregates does not require a sort.
        """
        return cls(lambda name: max_by(name, max_col), value)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slices: Sequence[Column],
    totals: Mapping[str, Running],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    Args:
        df: The input DataFrame.
        keys: The grouping columns.
        order_by: The columns to sort each group by, ascending.
        slices: Expressions, from coarse to fine, that are non-decreasing along ``order_by`` and
            bound the slice size, such as the day of a series with one row per minute.
        totals: The aggregates by output column name. They are null for a group's first row.
    """
    slice_exprs = {f"{SLICE}{depth}": column for depth, column in enumerate(slices)}
    input_exprs = {name: aggregate.of for name, aggregate in totals.items()}
    return _scan(
        df.withColumns(slice_exprs | input_exprs),
        keys,
        list(slice_exprs),
        order_by,
        totals,
    ).drop(*slice_exprs)


def with_preceding_aggregates_in_groups(
    groups: Groups, order_by: Sequence[str], totals: Mapping[str, Running]
) -> DataFrame:
    """Apply :func:`with_preceding_aggregates` when no expression bounds the slice size."""
    small_df = with_preceding_aggregates(
        groups.small, groups.keys, order_by, [], totals
    )
    if groups.large is None:
        return small_df
    sliced_df = groups.large_in_slices(order_by)
    large_df = with_preceding_aggregates(
        sliced_df, groups.keys, order_by, [col(SLICE)], totals
    )
    return small_df.unionByName(large_df.drop(SLICE))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``."""

    def take_top_n(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    # Up to this threshold, Spark already applies the limit in each task before the shuffle.
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df.withColumn(_SOURCE, spark_partition_id()), *keys, _SOURCE)
    return take_top_n(df.drop(_SOURCE), *keys)


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    slice_cols: list[str],
    order_by: Sequence[str],
    totals: Mapping[str, Running],
) -> DataFrame:
    agg_exprs = {name: aggregate.fold(name) for name, aggregate in totals.items()}
    if not slice_cols:
        ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
        )
    slice_keys = [*keys, *slice_cols]
    slice_totals_df = df.groupBy(*slice_keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    carry_in_df = _scan(slice_totals_df, keys, slice_cols[:-1], slice_cols[-1:], totals)
    combined_df = df.withColumn(_IS_ROW, lit(True)).unionByName(
        carry_in_df.withColumn(_IS_ROW, lit(False)), allowMissingColumns=True
    )
    return (
        _scan(combined_df, slice_keys, [], [_IS_ROW, *order_by], totals)
        .filter(_IS_ROW)
        .drop(_IS_ROW)
    )
