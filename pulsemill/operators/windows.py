"""Event-time window aggregations.

Batch queries return every window. On a stream watermarked by :class:`StreamClock`, append mode
emits each window once, when the watermark reaches the window's end.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_estimate,
    lit,
    session_window,
    struct,
    unix_micros,
    when,
    window,
)

from pulsemill.functions.measures import finite_or_null
from pulsemill.functions.sketches import distinct_sketch, approximate_percentile
from pulsemill.functions.times import parse_interval, shift_timestamp
from pulsemill.operators.report import DEFAULT_RULES, ReportRules
from pulsemill.schema import POSITION_COLUMNS
from pulsemill.skew.lookup import null_safe_join

# Published metrics use one-minute windows with a two-minute watermark delay for late events.
WINDOW = "1 minute"
WATERMARK_DELAY = "2 minutes"
# Large enough to shift the earliest parseable timestamp past the Unix epoch.
_MIN_EVENT_TIME_SHIFT = timedelta(days=720_000)


@dataclass(frozen=True)
class StreamClock:
    """Watermarks a stream so that windows close based on the maximum event time across devices.

    Spark's watermark starts at the Unix epoch and would drop earlier events, such as those from a
    reset device clock in a time zone ahead of UTC. To avoid this, event time is shifted forward
    by a fixed offset within the stream.

    Attributes:
        lateness: How long a window stays open for late events.
        step: An interval at which window starts repeat. The offset is rounded up to a multiple
            of it to preserve window alignment.
    """

    lateness: str = WATERMARK_DELAY
    step: str = "1 day"

    def watermarked(self, events: DataFrame) -> DataFrame:
        """Shift event time and add a watermark. Call :meth:`in_true_time` after aggregating."""
        shifted = events.withColumn(
            "event_time", shift_timestamp(col("event_time"), self._head_start)
        )
        return shifted.withWatermark("event_time", self.lateness)

    def in_true_time(self, aggregated: DataFrame) -> DataFrame:
        """Undo the event-time shift on ``window`` and on all top-level timestamp columns."""

        def restore_timestamp(name: str) -> Column:
            return shift_timestamp(col(name), -self._head_start)

        columns = {
            name: restore_timestamp(name)
            for name, dtype in aggregated.dtypes
            if dtype == "timestamp"
        }
        if "window" in aggregated.columns:
            bounds = (
                restore_timestamp(f"window.{bound}").alias(bound)
                for bound in ("start", "end")
            )
            columns["window"] = struct(*bounds)
        return aggregated.withColumns(columns)

    @property
    def _head_start(self) -> timedelta:
        return _MIN_EVENT_TIME_SHIFT + -_MIN_EVENT_TIME_SHIFT % parse_interval(
            self.step
        )


def tumbling_window(size: str = WINDOW) -> Column:
    """Return an event's epoch-aligned tumbling window (start inclusive, end exclusive)."""
    return window("event_time", size).alias("window")


def flatten_window(windows: DataFrame) -> DataFrame:
    """Replace the nested ``window`` with leading ``window_start`` and ``window_end`` columns."""
    bounds = [
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return windows.select(*bounds, "*").drop("window")


def window_average(events: DataFrame, size: str = WINDOW) -> DataFrame:
    """Build the metrics table: the mean value per window and device type, including null types."""
    grouped = events.groupBy(tumbling_window(size), "device_type")
    return grouped.agg(avg("value").alias("avg_value"))


def reconcile_windows(
    events: DataFrame, metrics: DataFrame, size: str = WINDOW
) -> DataFrame:
    """Left join per-window event counts to published averages, flagging matches as ``closed``."""
    event_counts = events.groupBy(tumbling_window(size), "device_type").agg(
        count("*").alias("event_rows")
    )
    published = metrics.select(
        "window", "device_type", lit(True).alias("closed"), "avg_value"
    )
    joined = null_safe_join(event_counts, published, ["window", "device_type"], "left")
    return joined.fillna(False, ["closed"])


def deduplicated_window_average(events: DataFrame, size: str = WINDOW) -> DataFrame:
    """Compute window means after deduplication. ``events`` must include ``POSITION_COLUMNS``.

    Duplicates have the same id, time, type and value; events with a null id are never
    deduplicated. Deduplication state is retained for exactly as long as the window is open.
    """
    id_is_null = col("event_id").isNull()
    # Unlike dropDuplicates, an aggregation combines duplicates map-side, before the shuffle.
    deduplicated = events.groupBy(
        tumbling_window(size),
        "device_type",
        "event_id",
        unix_micros("event_time").alias("event_micros"),
        # The state store compares keys bytewise, so add zero to normalise -0.0 to 0.0.
        (col("value") + 0.0).alias("value"),
        *(when(id_is_null, col(name)).alias(name) for name in POSITION_COLUMNS),
    ).count()
    return deduplicated.groupBy("window", "device_type").agg(
        count("*").alias("event_rows"), avg("value").alias("avg_value")
    )


def sliding_summary(
    events: DataFrame, size: str = "5 minutes", step: str = WINDOW
) -> DataFrame:
    """Compute the row count and mean/min/max of finite values per sliding window and type."""
    value = finite_or_null(col("value"))
    return events.groupBy(window("event_time", size, step), "device_type").agg(
        count("*").alias("event_rows"),
        avg(value).alias("avg_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def window_percentile(
    events: DataFrame, size: str = "5 minutes", rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the untrimmed duration percentile and active device count per window and type."""
    percentile = approximate_percentile(col("event_duration"), rules.percentile)
    return events.groupBy(tumbling_window(size), "device_type").agg(
        count("*").alias("event_rows"),
        percentile.alias(rules.percentile_column),
        hll_sketch_estimate(distinct_sketch("device_id")).alias("active_devices"),
    )


def device_sessions(events: DataFrame, pause: str = "5 minutes") -> DataFrame:
    """Group each device's events into sessions split by inactivity gaps longer than ``pause``."""
    # Events with a null device id must still advance the watermark. Referencing event_time in the
    # filter prevents predicate pushdown below the watermark.
    has_device = when(col("device_id").isNotNull(), col("event_time")).isNotNull()
    return (
        events.filter(has_device)
        .groupBy("device_id", session_window("event_time", pause))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_last"),
            count("*").alias("event_rows"),
            F.sum("event_duration").alias("total_duration"),
        )
        .drop("session_window")
    )
