"""Predict the device type of events where it is missing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, floor, greatest, lit, log, struct

from pulsemill.functions.measures import finite_or_null
from pulsemill.functions.times import hour_of_day
from pulsemill.skew.lookup import Lookup
from pulsemill.workspace import materialize

_BANDS = ("duration_band", "value_band", "day_part")
# Feature combinations for which the most frequent device type is learned.
_CONTEXTS = (
    ("device_id", "value_band"),
    ("device_id",),
    ("duration_band", "value_band", "day_part"),
)
# Pseudo-count added to the reliability denominator to penalize rules with low support.
_UNCERTAINTY_PENALTY = 2


@dataclass(frozen=True)
class TypeClassifier:
    """Device type classifier based on decision tables.

    Each table maps a feature combination, such as device and value band, to its most frequent
    type and a reliability score. The most reliable match is used for each event, so prediction
    cost does not grow with the number of types.

    Attributes:
        tables: One decision table per feature combination.
        commonest: The fallback type when no table matches, or None without training events.
    """

    tables: tuple[Lookup, ...]
    commonest: str | None

    @classmethod
    def fit(cls, events: DataFrame) -> "TypeClassifier":
        """Fit the classifier on events with a non-null device type."""
        labeled = _with_bands(events.filter(col("device_type").isNotNull()))
        counts = materialize(
            labeled.groupBy("device_id", *_BANDS, "device_type").count()
        )
        global_prediction = _predict_by_context(counts, ()).first()
        return cls(
            tuple(
                Lookup.of(_predict_by_context(counts, context), context)
                for context in _CONTEXTS
            ),
            global_prediction["decision"]["device_type"],
        )

    def predict(self, events: DataFrame) -> DataFrame:
        """Add ``predicted_type``, ignoring any existing ``device_type``."""
        fallback = struct(
            lit(0.0).alias("reliability"),
            lit(self.commonest).cast("string").alias("device_type"),
        )
        scored = _with_bands(events).withColumn("best", fallback)
        for table in self.tables:
            scored = table.attach(scored, "left")
            scored = scored.withColumn("best", greatest("best", "decision")).drop(
                "decision"
            )
        return scored.select(
            *events.columns, col("best.device_type").alias("predicted_type")
        )


def _with_bands(events: DataFrame) -> DataFrame:
    """Add binned features for duration, value and time of day.

    Duration and value bands are log-scaled to suit any unit. Nulls form a separate band.
    """
    return events.withColumns(
        {
            "duration_band": floor(2 * log(finite_or_null(col("event_duration")))),
            "value_band": floor(5 * asinh(finite_or_null(col("value")))),
            "day_part": floor(hour_of_day(col("event_time")) / 4),
        }
    )


def _predict_by_context(counts: DataFrame, context: tuple[str, ...]) -> DataFrame:
    type_counts = counts.groupBy(*context, "device_type").agg(
        F.sum("count").alias("votes")
    )
    top_type = F.max(struct("votes", "device_type"))
    decision = struct(
        (top_type["votes"] / (F.sum("votes") + _UNCERTAINTY_PENALTY)).alias(
            "reliability"
        ),
        top_type["device_type"].alias("device_type"),
    )
    return type_counts.groupBy(*context).agg(decision.alias("decision"))
