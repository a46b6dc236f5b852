"""Baseline models of event measures by device type, device and time of day."""

import sys
from dataclasses import dataclass, replace
from functools import partial
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    var_pop,
)

from pulsemill.functions.measures import finite_or_null, nearest_rank
from pulsemill.functions.times import hour_of_day
from pulsemill.models.daily_cycle import (
    TYPE_AND_HOUR,
    estimate_daily_cycle,
    compute_hourly_sums,
)
from pulsemill.models.shrinkage import shrunk_mean
from pulsemill.schema import SENSOR_KEYS
from pulsemill.skew.lookup import Lookup
from pulsemill.skew.ranks import values_at_ranks
from pulsemill.workspace import materialize

# Prior weights: the sample size at which a group's offset or variance weighs as much as its prior.
_OFFSET_PRIOR = 2
_VARIANCE_PRIOR = 8
# Variance floor that keeps z-scores finite for a constant measure.
_MIN_VARIANCE = 1e-12
_CYCLE_COLUMNS = ("expected", "type_rows", "type_scatter")


def log_duration() -> Column:
    """Return the log duration, or null if undefined. The log is used as durations are skewed."""
    return log(finite_or_null(col("event_duration")))


@dataclass(frozen=True)
class Norm:
    """Baseline mean and spread of a measure: a per-type daily cycle plus a per-sensor offset.

    Estimates for sensors with little history shrink toward their device type. Unknown types fall
    back to fleet-wide statistics.

    Attributes:
        measure: The modelled expression, null where it is not finite.
        fleet_mean: The mean over all training events.
        fleet_variance: The variance over all training events.
        cycles: The expected value per type and hour of day, and the type's sum of squared errors.
        sensors: The count, mean and variance of the residuals from the cycle per sensor.
    """

    measure: Column
    fleet_mean: float
    fleet_variance: float
    cycles: Lookup
    sensors: Lookup

    @classmethod
    def fit(cls, events: DataFrame, measure: Column) -> "Norm":
        """Fit the model in two scans on events with a device type, a time and a finite measure."""
        measure = finite_or_null(measure)
        hourly = materialize(
            _with_type_squared_error(
                estimate_daily_cycle(compute_hourly_sums(events, measure))
            )
        )
        mean_expr = F.sum("total") / F.sum("rows")
        mean, variance = hourly.agg(
            mean_expr, F.sum("squares") / F.sum("rows") - mean_expr**2
        ).first()
        cycles = Lookup(hourly.select(*TYPE_AND_HOUR, *_CYCLE_COLUMNS), TYPE_AND_HOUR)

        residuals = cycles.attach(_with_hour(events)).select(
            *SENSOR_KEYS, (measure - col("expected")).alias("distance")
        )
        sensor_stats = (
            residuals.dropna()
            .groupBy(*SENSOR_KEYS)
            .agg(
                F.count("*").alias("rows"),
                avg("distance").alias("mean"),
                var_pop("distance").alias("variance"),
            )
        )
        variance = 1.0 if variance is None else variance
        return cls(
            measure, mean or 0.0, variance, cycles, Lookup.of(sensor_stats, SENSOR_KEYS)
        )

    def narrowed_to(self, events: DataFrame) -> "Norm":
        """Return the model pruned to the sensors in ``events``, if that avoids a shuffle."""
        return replace(self, sensors=self.sensors.narrowed_to(events))

    def apply(self, events: DataFrame) -> DataFrame:
        """Add ``centre``, ``spread``, ``z_score`` and the training row count ``sensor_rows``."""
        joined = self.sensors.attach(
            self.cycles.attach(_with_hour(events), "left"), "left"
        )
        count = col("rows")
        offset = shrunk_mean(count * col("mean"), count, lit(0.0), _OFFSET_PRIOR)
        type_variance = shrunk_mean(
            col("type_scatter"), col("type_rows") - 1, lit(self.fleet_variance), 1
        )
        variance = shrunk_mean(
            count * col("variance"), count - 1, type_variance, _VARIANCE_PRIOR
        )
        return joined.select(
            *events.columns,
            (coalesce("expected", lit(self.fleet_mean)) + offset).alias("centre"),
            sqrt(greatest(variance, lit(_MIN_VARIANCE))).alias("spread"),
            coalesce(count, lit(0)).alias("sensor_rows"),
        ).withColumn("z_score", (self.measure - col("centre")) / col("spread"))


def _with_type_squared_error(cycle: DataFrame) -> DataFrame:
    """Add each type's row count and sum of squared errors to its 24 hourly rows."""
    expected = col("expected")
    type_window = Window.partitionBy("device_type")
    sse = col("squares") - expected * (2 * col("total") - col("rows") * expected)
    return cycle.withColumns(
        {
            "type_rows": F.sum("rows").over(type_window),
            "type_scatter": F.sum(sse).over(type_window),
        }
    )


def _with_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("hour_of_day", hour_of_day(col("event_time")))


@dataclass(frozen=True)
class DurationLimits:
    """Percentile-based duration thresholds by device type, device and time of day.

    Attributes:
        norm: The baseline model of log duration.
        z_limit: The empirical percentile of the training z-scores, with no distribution assumed.
    """

    norm: Norm
    z_limit: float

    @classmethod
    def fit(cls, events: DataFrame, percentile: float = 0.95) -> "DurationLimits":
        """Fit thresholds that cover the fraction ``percentile`` of ``events``."""
        norm = Norm.fit(events, log_duration())
        ranks = {"z_limit": partial(nearest_rank, percentile)}
        quantiles = values_at_ranks(norm.apply(events), [], col("z_score"), ranks)
        z_limit = quantiles.first()["z_limit"]
        return cls(
            norm, NormalDist().inv_cdf(percentile) if z_limit is None else z_limit
        )

    def apply(self, events: DataFrame) -> DataFrame:
        """Add ``duration_limit``, which never depends on the event's duration, and ``too_slow``."""
        limit = exp(col("centre") + self.z_limit * col("spread"))
        limit = least(greatest(limit, lit(sys.float_info.min)), lit(sys.float_info.max))
        with_limit = self.norm.apply(events).select(
            *events.columns, limit.alias("duration_limit")
        )
        return with_limit.withColumn(
            "too_slow", col("event_duration") > col("duration_limit")
        )
