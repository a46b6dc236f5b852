"""Numeric expressions that stay well defined on NaN, infinity and constant data."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    count,
    greatest,
    lit,
    log2,
    rint,
    stddev_samp,
    when,
)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinity, and null for null. Spark orders NaN above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def mean(value: Column) -> Column:
    """Compute the group mean, avoiding rounding error when all values are equal."""
    return when(_all_equal(value), F.max(value)).otherwise(avg(value))


def sample_stddev(value: Column) -> Column:
    """Compute the group's sample standard deviation: null for one value, 0 for equal values."""
    return when(_all_equal(value) & (count(value) > 1), 0.0).otherwise(
        stddev_samp(value)
    )


def _all_equal(value: Column) -> Column:
    return (F.min(value) == F.max(value)) & is_finite(F.max(value))


def absolute_deviation(value: Column, centre: Column) -> Column:
    """Return the absolute deviation of a value from the centre of its group."""
    return F.abs(value - centre)


def within_sigmas(
    value: Column, centre: Column, stddev: Column, sigmas: float
) -> Column:
    """Check whether a value is at most ``sigmas`` standard deviations from the centre.

    A NaN ``stddev`` accepts every value and a null ``stddev`` returns null.
    """
    return absolute_deviation(value, centre) <= sigmas * stddev


def nearest_rank(share: float, size: Column) -> Column:
    """Return the rank ``ceil(share * size)``, using decimal arithmetic for an exact result."""
    return greatest(ceil(lit(Decimal(str(share))) * size).cast("long"), lit(1))


def power_of_two_bucket(value: Column) -> Column:
    """Return the smallest power of two (1, 2, 4, ...) greater than or equal to a finite value."""
    # log2 is inexact near a power of two, so use it only to pick the nearest candidate.
    exponent = greatest(rint(log2(value)), lit(0))
    nearest_power = F.pow(lit(2.0), exponent)
    return when(value <= nearest_power, nearest_power).otherwise(nearest_power * 2)
