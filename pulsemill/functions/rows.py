"""Row-level expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, isnull, lit, xxhash64


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    Catalyst inlines a projected expression into each filter that it pushes down, but a generator
    blocks that pushdown. This generator yields exactly one row per input row.
    """
    return explode(array(expr))


def fingerprint(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit row hash. Spark's hash skips nulls, so null flags are hashed as well."""
    return xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))
