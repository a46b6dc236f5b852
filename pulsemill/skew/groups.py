"""Detection and range partitioning of skewed groups that are too large to sort in one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from pulsemill.skew import limits
from pulsemill.skew.lookup import Lookup
from pulsemill.workspace import materialize

SLICE = "_slice"
_SOURCE = "_source"


@dataclass(frozen=True)
class Groups:
    """A DataFrame split into skewed and non-skewed groups by row count.

    Attributes:
        keys: The grouping columns.
        small: Rows of the groups that are small enough not to cause straggler tasks.
        large: Rows of the skewed groups, or None if there are none.
    """

    keys: tuple[str, ...]
    small: DataFrame
    large: DataFrame | None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "Groups":
        """Split ``df`` by group size. Counting the rows takes one scan of the key columns."""
        spark, size = df.sparkSession, col("count")
        counts_df = df.groupBy(*keys).count()
        hot_keys = Lookup.of(
            counts_df.filter(size > limits.get_group_row_threshold(spark)), keys
        )
        if not hot_keys.is_empty:
            # Splitting a group does not help if every task would get at least as many rows anyway.
            rows_per_task = hot_keys.table.agg(F.sum(size)).first()[
                0
            ] / limits.get_shuffle_partitions(spark)
            hot_keys = Lookup(
                hot_keys.table.filter(size >= rows_per_task), keys, sizes="count"
            )
        if hot_keys.is_empty:
            return cls(tuple(keys), df, None)
        return cls(tuple(keys), hot_keys.exclude(df), hot_keys.keep(df))

    def large_in_slices(self, order_by: Sequence[str]) -> DataFrame:
        """Range-partition the skewed groups evenly, with ``SLICE`` IDs in ``order_by`` order."""
        # The source partition ID breaks ties, so even runs of identical rows can be split. Range
        # bounds are sampled, so materialize the result to give all readers the same slices.
        return materialize(
            self.large.withColumn(_SOURCE, spark_partition_id())
            .repartitionByRange(*self.keys, *order_by, _SOURCE)
            .withColumn(SLICE, spark_partition_id())
            .drop(_SOURCE)
        )

    def in_slices(self, order_by: Sequence[str]) -> DataFrame:
        """Return all rows with a ``SLICE`` ID; each small group is a single slice."""
        small_df = self.small.withColumn(SLICE, lit(0))
        return (
            small_df
            if self.large is None
            else small_df.unionByName(self.large_in_slices(order_by))
        )
