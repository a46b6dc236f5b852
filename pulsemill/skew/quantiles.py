"""Exact nearest-rank quantiles for skewed data: most groups are small and a few may be huge."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, row_number

from pulsemill.functions.measures import nearest_rank
from pulsemill.skew.groups import Groups
from pulsemill.skew.ranks import GROUP_ROWS, values_at_ranks


def exact_quantile(
    groups: Groups, value: Column, quantile: float, output_col: str
) -> DataFrame:
    """Return each group's ``GROUP_ROWS`` count and its ``quantile`` of ``value`` as ``output_col``.

    The rank is ``ceil(quantile * row_count)``. Small groups are sorted; large ones use histograms.
    """
    quantiles_df = _quantile_by_sorting(
        groups.small, groups.keys, value.cast("double"), quantile, output_col
    )
    if groups.large is None:
        return quantiles_df
    ranks = {output_col: partial(nearest_rank, quantile)}
    return quantiles_df.unionByName(
        values_at_ranks(groups.large, groups.keys, value, ranks)
    )


def _quantile_by_sorting(
    df: DataFrame, keys: Sequence[str], value: Column, quantile: float, output_col: str
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(output_col)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.select(*keys, value.alias(output_col))
        .withColumn("place", row_number().over(ordered_window))
        .withColumn(GROUP_ROWS, count("*").over(unbounded_window))
        .filter(col("place") == nearest_rank(quantile, col(GROUP_ROWS)))
        .select(*keys, GROUP_ROWS, output_col)
    )
