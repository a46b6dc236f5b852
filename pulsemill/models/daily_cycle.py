"""Daily seasonality estimates and hourly forecasts per device type."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from pulsemill.functions.measures import is_finite
from pulsemill.functions.times import HOUR, day_start, hour_of_day, period_start
from pulsemill.models.shrinkage import shrunk_mean

TYPE_AND_HOUR = ("device_type", "hour_of_day")
_HOURS_PER_DAY = 24
_SUM_COLUMNS = ("rows", "total", "squares")
# The smoothing weight of neighbouring hours decays linearly to zero at this distance.
_SMOOTHING_RADIUS_HOURS = 3
# Prior weights: the event count at which an hour has the same weight as its neighbourhood, and at
# which the neighbourhood has the same weight as the whole day.
_HOUR_PRIOR = 30
_NEIGHBOURHOOD_PRIOR = 0.5


def compute_hourly_sums(events: DataFrame, measure: Column) -> DataFrame:
    """Compute ``rows``, ``total`` and ``squares`` of finite values per type and ``hour_start``."""
    hour = period_start(col("event_time"), HOUR).alias("hour_start")
    return (
        events.dropna(subset=["device_type", "event_time"])
        .select("device_type", hour, measure.alias("measure"))
        .filter(is_finite(col("measure")))
        .groupBy("device_type", "hour_start")
        .agg(
            count("*").alias("rows"),
            F.sum("measure").alias("total"),
            F.sum(col("measure") * col("measure")).alias("squares"),
        )
    )


def estimate_daily_cycle(hourly_sums: DataFrame) -> DataFrame:
    """Return the ``expected`` measure and observed sums per type for all 24 hours of the day.

    An hour with many events stays close to its own mean. A sparse hour shrinks towards the mean of
    neighbouring hours, which in turn shrinks towards the daily mean. ``hours_seen`` is the number
    of hourly means available for the type.
    """
    observed = hourly_sums.groupBy(
        "device_type", hour_of_day(col("hour_start")).alias("seen_hour")
    ).agg(
        count("*").alias("hours_seen"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    rows, total = col("rows"), col("total")
    hour_diff = F.abs(col("seen_hour") - col("hour_of_day"))
    weight = greatest(
        1 - least(hour_diff, _HOURS_PER_DAY - hour_diff) / _SMOOTHING_RADIUS_HOURS,
        lit(0),
    )
    same_hour_sums = {
        name: F.sum(when(hour_diff == 0, col(name))) for name in _SUM_COLUMNS
    }
    daily_mean = F.sum(total) / F.sum(rows)
    smoothed_mean = shrunk_mean(
        F.sum(weight * total), F.sum(weight * rows), daily_mean, _NEIGHBOURHOOD_PRIOR
    )
    return (
        observed.withColumn(
            "hour_of_day", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1)))
        )
        .groupBy(*TYPE_AND_HOUR)
        .agg(
            shrunk_mean(
                same_hour_sums["total"],
                same_hour_sums["rows"],
                smoothed_mean,
                _HOUR_PRIOR,
            ).alias("expected"),
            F.sum("hours_seen").alias("hours_seen"),
            *(column.alias(name) for name, column in same_hour_sums.items()),
        )
    )


def forecast_day(events: DataFrame, day: date, min_hours: int = 24) -> DataFrame:
    """Forecast the 24 UTC hours of ``day`` per type, with the actual mean where available.

    Only events before ``day`` are used for training, and a type needs at least ``min_hours``
    hourly means in that history.
    """
    midnight = day_start(lit(day))
    value = col("value")
    is_past = col("event_time") < midnight
    is_forecast_day = ~is_past & (col("event_time") < day_start(date_add(lit(day), 1)))
    hour_start = unix_seconds(midnight) + col("hour_of_day") * HOUR.seconds
    forecasts = (
        estimate_daily_cycle(compute_hourly_sums(events.filter(is_past), value))
        .filter(col("hours_seen") >= min_hours)
        .select(
            "device_type", timestamp_seconds(hour_start).alias("hour_start"), "expected"
        )
    )
    actuals = compute_hourly_sums(events.filter(is_forecast_day), value)
    return forecasts.join(actuals, ["device_type", "hour_start"], "left").select(
        "device_type",
        "hour_start",
        (col("total") / col("rows")).alias("actual_value"),
        col("expected").alias("forecast_value"),
    )
