"""Deterministic, size-limited sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 2**40


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` rows with the lowest hashes, regardless of order or partitioning."""
    hash_fraction = pmod(xxhash64(*df.columns), lit(_HASH_RANGE)) / _HASH_RANGE
    # Oversample so that the probability of fewer than `size` rows passing is below exp(-100).
    prefiltered_df = df.filter(hash_fraction * df.count() < 2 * size + 200)
    return prefiltered_df.orderBy(hash_fraction, *df.columns).limit(size)
