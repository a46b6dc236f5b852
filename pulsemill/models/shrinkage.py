"""Shrinkage estimators that regularize small groups toward a prior from a larger group."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def shrunk_mean(
    total: Column, weight: Column, prior: Column, prior_weight: float
) -> Column:
    """Return the group mean shrunk toward ``prior`` by ``prior_weight`` pseudo-observations.

    Returns the prior for a group with no observations, indicated by a null ``total``.
    """
    data_weight = when(total.isNotNull(), weight).otherwise(0)
    return (coalesce(total, lit(0.0)) + prior_weight * prior) / (
        data_weight + prior_weight
    )
