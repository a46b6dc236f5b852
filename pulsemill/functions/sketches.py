"""Sketch aggregates, which keep a compact, mergeable summary of a group instead of its rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    isnan,
    lit,
    nanvl,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from pulsemill.functions.measures import nearest_rank

# Keeps the relative rank error of an approximate percentile well below 1/10,000.
PERCENTILE_ACCURACY = 20_000
# 2**14 registers give a standard error of 0.8%, in at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14
# The smallest theta sketch that Spark builds has 2**4 entries.
_THETA_MIN_LG_ENTRIES = 4


def approximate_percentile(value: Column, quantile: float) -> Column:
    """Return an observed value close to the nearest-rank percentile, ranking NaN highest."""
    # Merged sketches misorder NaN, so sketch it as infinity and use counts to distinguish the two.
    is_nan_rank = nearest_rank(quantile, F.count(value)) > F.count(
        when(~isnan(value), value)
    )
    estimate = percentile_approx(
        nanvl(value, lit(float("inf"))), quantile, PERCENTILE_ACCURACY
    )
    return when(estimate.isNotNull() & is_nan_rank, float("nan")).otherwise(estimate)


def distinct_sketch(col_name: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values."""
    return hll_sketch_agg(_hash_column(col_name), _HLL_LG_CONFIG_K)


def has_min_distinct(col_name: str, count: int) -> Column:
    """Check whether a column has at least ``count`` distinct non-null values, by 64-bit hash.

    A theta sketch retains every hash until it is full and never estimates below its capacity after
    that. Its capacity here exceeds ``count``, so the result has no estimation error.
    """
    sketch = theta_sketch_agg(
        _hash_column(col_name), max(count.bit_length(), _THETA_MIN_LG_ENTRIES)
    )
    return theta_sketch_estimate(sketch) >= count


def _hash_column(col_name: str) -> Column:
    """Hash non-null values, because the sketches would otherwise skip empty strings."""
    return when(col(col_name).isNotNull(), xxhash64(col_name))
