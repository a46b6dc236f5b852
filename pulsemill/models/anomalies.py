"""Anomaly detection for incoming events against historical data. Both models support streaming."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, hypot, lit, when

from pulsemill.functions.measures import is_finite, within_sigmas
from pulsemill.models.norms import Norm, log_duration
from pulsemill.operators.events import valid_events
from pulsemill.operators.report import duration_moments, finite_report_input
from pulsemill.skew.lookup import Lookup

# Z-scores assigned when a device sends a type it has never sent before, and when a measure is NaN
# or infinite.
_NEW_SENSOR_Z = 2.0
_NOT_FINITE_Z = 100.0


@dataclass(frozen=True)
class DurationBaselines:
    """Duration mean and standard deviation per type, as used to trim daily report outliers."""

    baselines: Lookup

    @classmethod
    def fit(cls, events: DataFrame) -> "DurationBaselines":
        """Fit a baseline for each device type with at least two distinct finite durations."""
        moments = (
            finite_report_input(events).groupBy("device_type").agg(*duration_moments())
        )
        baselines = moments.filter(col("std_duration") > 0).select(
            "device_type",
            col("mean_duration").alias("baseline_mean"),
            col("std_duration").alias("baseline_std"),
        )
        return cls(Lookup.of(baselines, ["device_type"]))

    def outliers(self, events: DataFrame, sigmas: float = 3) -> DataFrame:
        """Return events over ``sigmas`` standard deviations from baseline, with a ``z_score``."""
        duration = col("event_duration")
        mean = col("baseline_mean")
        stddev = col("baseline_std")
        return (
            self.baselines.attach(events)
            .filter(
                is_finite(duration) & ~within_sigmas(duration, mean, stddev, sigmas)
            )
            .withColumn("z_score", (duration - mean) / stddev)
        )


@dataclass(frozen=True)
class AnomalyScorer:
    """Scores how unusual an event's value and duration are for its type, device and time of day."""

    durations: Norm
    values: Norm

    @classmethod
    def fit(cls, events: DataFrame) -> "AnomalyScorer":
        """Fit the duration and value models on the valid events."""
        history = valid_events(events)
        return cls(Norm.fit(history, log_duration()), Norm.fit(history, col("value")))

    def narrowed_to(self, events: DataFrame) -> "AnomalyScorer":
        """Return a scorer pruned to the entries ``events`` need, without changing their scores."""
        return AnomalyScorer(
            self.durations.narrowed_to(events), self.values.narrowed_to(events)
        )

    def score(self, events: DataFrame) -> DataFrame:
        """Add ``duration_z``, ``value_z``, ``new_sensor`` and the combined ``anomaly_score``.

        The score is the Euclidean norm of the z-scores: about 1 for a typical event and rarely
        above 4. A missing measure contributes zero.
        """
        duration_scored = self.durations.apply(events).select(
            *events.columns,
            col("z_score").alias("duration_z"),
            (col("sensor_rows") == 0).alias("new_sensor"),
        )
        scored = self.values.apply(duration_scored).select(
            *events.columns, "duration_z", col("z_score").alias("value_z"), "new_sensor"
        )
        novelty_score = when(col("new_sensor"), _NEW_SENSOR_Z).otherwise(0.0)
        measure_score = hypot(
            _anomaly_z_score("event_duration", "duration_z"),
            _anomaly_z_score("value", "value_z"),
        )
        return scored.withColumn("anomaly_score", hypot(measure_score, novelty_score))


def _anomaly_z_score(measure_col: str, z_score_col: str) -> Column:
    non_finite_penalty = when(~is_finite(col(measure_col)), _NOT_FINITE_Z)
    return coalesce(col(z_score_col), non_finite_penalty, lit(0.0))
