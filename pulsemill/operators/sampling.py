"""Deterministic stratified sampling by device type and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    count,
    explode,
    expm1,
    first,
    inline,
    isnull,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from pulsemill.operators.events import with_event_date
from pulsemill.schema import DAY_AND_TYPE
from pulsemill.skew.lookup import Lookup

_DRAW_BITS = 53
_CONTENT_KEYS = (*DAY_AND_TYPE, "content")


def sample_per_group(df: DataFrame, sample_size: int = 200, seed: int = 0) -> DataFrame:
    """Sample ``sample_size`` rows per device type and day without replacement.

    Smaller groups are returned in full. Each row gets a pseudorandom draw based on the seed, its
    content and its index among duplicates, and the lowest draws are selected. The sample is
    therefore independent of row order and file layout. Only hashes are shuffled; a second scan
    fetches the selected rows.
    """
    # Cast doubles to strings to distinguish 0.0 from -0.0. xxhash64 skips nulls, so add null flags.
    hash_inputs = (
        col(name).cast(dtype.replace("double", "string")) for name, dtype in df.dtypes
    )
    content_hash = xxhash64(lit(seed), *hash_inputs, *map(isnull, df.columns))
    hashed_rows = with_event_date(
        df.withColumns({"content": content_hash, "row": struct(*df.columns)})
    )
    rank = row_number().over(
        Window.partitionBy(*DAY_AND_TYPE).orderBy("draw", "content")
    )
    sampled = (
        _select_candidates(hashed_rows, sample_size)
        .withColumn("place", rank)
        .filter(col("place") <= sample_size)
    )
    return (
        Lookup.of(sampled.groupBy(*_CONTENT_KEYS).count(), _CONTENT_KEYS)
        .attach(hashed_rows.select(*_CONTENT_KEYS, "row"))
        .groupBy(*_CONTENT_KEYS, "count")
        .agg(first("row").alias("row"))
        .select(inline(array_repeat("row", col("count").cast("int"))))
    )


def _select_candidates(hashed_rows: DataFrame, sample_size: int) -> DataFrame:
    """Prefilter to the row copies whose exponential ``draw`` is below an oversampling cutoff."""
    # By the Chernoff bound, this expected count gives P(candidates < sample_size) < exp(-100).
    expected_count = 2 * sample_size + 200
    group_size = col("count")
    copy = col("copy")
    large_groups = Lookup.of(
        hashed_rows.groupBy(*DAY_AND_TYPE).count().filter(group_size > expected_count),
        DAY_AND_TYPE,
    )
    hash_counts = hashed_rows.groupBy(*_CONTENT_KEYS).agg(count("*").alias("copies"))
    return (
        large_groups.attach(hash_counts, "left")
        .withColumn(
            "copy", explode(sequence(lit(1), least("copies", lit(sample_size))))
        )
        .withColumn("draw", aggregate(sequence(lit(1), copy), lit(0.0), _next_draw))
        .filter(
            group_size.isNull() | (-expm1(-col("draw")) * group_size <= expected_count)
        )
    )


def _next_draw(previous: Column, copy: Column) -> Column:
    """Return the next exponential order statistic for a row's duplicates.

    Draws are generated in ascending order, so only the lowest need to be computed.
    """
    random_bits = shiftrightunsigned(xxhash64("content", copy), 64 - _DRAW_BITS)
    return previous - log1p(-random_bits / 2**_DRAW_BITS) / (col("copies") - copy + 1)
