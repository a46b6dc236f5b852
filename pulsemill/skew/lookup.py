"""Join a large table with a derived lookup table whose size is not known in advance."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from pulsemill.skew import limits
from pulsemill.workspace import materialize

# Rows are counted per hash bucket of the join key. A bucket gets one salt per _SHARE_PER_SALT of
# the total rows, so that no key sends more than that fraction to a single task.
_CELLS = 4096
_SHARE_PER_SALT = 0.001
# A stream cannot be scanned for hot keys up front, so every key gets a smaller, fixed salt count.
_STREAM_SALTS = 32
_SALT = "_salt"
_IN_TABLE, _IN_ROWS = "_in_table", "_in_rows"
_HASH_ENTRY_BYTES = 64


class Lookup:
    """A lookup table that chooses its join strategy from its estimated size.

    Uses a broadcast join if the table is within the broadcast threshold, and otherwise a shuffle
    join with hot keys salted. Joins are null-safe: null keys match, as they do in ``groupBy``.
    """

    def __init__(
        self, materialized_df: DataFrame, keys: Sequence[str], sizes: str | None = None
    ) -> None:
        """Estimate the size of a table that is cheap to rescan; use :meth:`of` for other tables.

        ``sizes`` optionally names a column with each key's row count on the other side of the
        join, so that a shuffle join does not have to scan that side for hot keys.
        """
        self.table = materialized_df
        self.keys = tuple(keys)
        self._sizes = sizes
        row_bytes = (
            _estimate_bytes(struct(*materialized_df.columns), materialized_df.schema)
            + _HASH_ENTRY_BYTES
        )
        self.bytes = materialized_df.agg(F.sum(row_bytes)).first()[0] or 0

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str], sizes: str | None = None
    ) -> "Lookup":
        """Materialize ``table`` and build a lookup from it."""
        return cls(materialize(table), keys, sizes)

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.bytes == 0

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.bytes <= limits.broadcast_bytes(self.table.sparkSession)

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join this table's non-key columns onto ``rows``; ``how`` is ``inner`` or ``left``."""
        return self._join(rows, self.table, how)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is in this table (left semi join)."""
        return self._join(rows, self.table.select(*self.keys), "left_semi")

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not in this table (left anti join)."""
        if self.is_empty:
            return rows
        return self._join(rows, self.table.select(*self.keys), "left_anti")

    def narrowed_to(self, rows: DataFrame) -> "Lookup":
        """Filter this lookup to the keys of a few ``rows`` if it is too large to broadcast."""
        if self.is_broadcast:
            return self
        key_lookup = Lookup.of(rows.select(*self.keys).distinct(), self.keys)
        return Lookup.of(key_lookup.keep(self.table), self.keys)

    def found_in(self, rows: DataFrame) -> "Lookup":
        """Return a lookup of the distinct keys present in both this table and ``rows``.

        Only the key columns of ``rows`` are read. If few keys match, the result can be broadcast
        even when this table cannot.
        """
        keys_df = rows.select(*self.keys)
        if self.is_broadcast:
            return Lookup.of(self.keep(keys_df).distinct(), self.keys)
        # groupBy deduplicates and matches keys in one shuffle; a null-safe join would need two.
        # String markers force sort aggregation, which uses less memory than hash aggregation.
        matched_df = (
            self.table.select(*self.keys, lit("").alias(_IN_TABLE))
            .unionByName(
                keys_df.withColumn(_IN_ROWS, lit("")), allowMissingColumns=True
            )
            .groupBy(*self.keys)
            .agg(F.max(_IN_TABLE).alias(_IN_TABLE), F.max(_IN_ROWS).alias(_IN_ROWS))
            .dropna(subset=[_IN_TABLE, _IN_ROWS])
        )
        return Lookup.of(matched_df.select(*self.keys), self.keys)

    def _join(self, rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
        if self.is_broadcast:
            return null_safe_join(rows, broadcast(table), self.keys, how)
        num_salts = self._salts_per_key(rows)
        # Salting by partition ID spreads identical rows and is stable across task retries.
        salted_df = rows.withColumn(_SALT, pmod(spark_partition_id(), num_salts))
        replicated_df = table.withColumn(
            _SALT, explode(sequence(lit(0), num_salts - 1))
        )
        return null_safe_join(salted_df, replicated_df, (*self.keys, _SALT), how).drop(
            _SALT
        )

    def _salts_per_key(self, rows: DataFrame) -> Column:
        if rows.isStreaming:
            return lit(_STREAM_SALTS)
        bucket = pmod(xxhash64(*self.keys), lit(_CELLS)).cast("int")
        source_df, count_expr = (
            (self.table, F.sum(self._sizes)) if self._sizes else (rows, count("*"))
        )
        bucket_counts = dict(source_df.groupBy(bucket).agg(count_expr).collect())
        rows_per_salt = max(
            _SHARE_PER_SALT * sum(bucket_counts.values()),
            limits.get_group_row_threshold(rows.sparkSession),
        )
        hot_bucket_salts = {
            bucket_id: math.ceil(n / rows_per_salt)
            for bucket_id, n in bucket_counts.items()
            if n > rows_per_salt
        }
        if not hot_bucket_salts:
            return lit(1)
        salt_count_map = map_from_arrays(
            lit(list(hot_bucket_salts)), lit(list(hot_bucket_salts.values()))
        )
        return when(
            bucket.isin(list(hot_bucket_salts)), element_at(salt_count_map, bucket)
        ).otherwise(1)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        sizes = (
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
        return sum(sizes, lit(16).cast("long"))
    if isinstance(data_type, ArrayType):
        header_bytes = lit(16).cast("long")
        element_type = data_type.elementType
        total_bytes = aggregate(
            value, header_bytes, lambda acc, x: acc + _estimate_bytes(x, element_type)
        )
        return coalesce(total_bytes, header_bytes)
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + 16
    if isinstance(data_type, AtomicType):
        return lit(8)
    raise TypeError(
        f"Cannot measure a lookup column of type {data_type.simpleString()}."
    )
