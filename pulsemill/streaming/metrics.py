"""Window averages with late-event correction and recovery from a lost checkpoint."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from pulsemill.functions.times import (
    collect_timestamp_literal,
    parse_interval,
    shift_timestamp,
)
from pulsemill.operators.events import clean_events, clean_messages
from pulsemill.operators.offsets import (
    METRICS_SINK,
    resume_offsets,
    filter_consumed_messages,
)
from pulsemill.operators.windows import (
    WATERMARK_DELAY,
    WINDOW,
    StreamClock,
    tumbling_window,
)
from pulsemill.schema import POSITION_COLUMNS
from pulsemill.sources.topics import Topic
from pulsemill.sources.versioned import VersionedTable, keep_all
from pulsemill.streaming.sinks import Sink
from pulsemill.streaming.subscriptions import stream_from
from pulsemill.workspace import materialize

_SUM_COLUMNS = ("event_rows", "value_rows", "value_sum")


@dataclass(frozen=True)
class CorrectedMetrics:
    """Averages of closed windows that include every event received so far, however late.

    Each batch writes only its own partial aggregates, which are merged on read. The stream is
    therefore stateless, and a late event costs no more than an on-time one.
    """

    window: str = WINDOW
    lateness: str = WATERMARK_DELAY

    def start(self, messages: DataFrame, sink: Sink) -> StreamingQuery:
        """Start or resume the metrics query without double-counting messages."""
        table = self._table(messages.sparkSession, sink)

        def process_batch(batch_df: DataFrame, version: int) -> None:
            table.upsert(_aggregate_by_window(batch_df, self.window), version)

        return sink.update(
            table, _to_partial_aggregates(clean_events(messages)), process_batch
        )

    def read(self, spark: SparkSession, sink: Sink) -> DataFrame:
        """Return ``event_rows`` and ``avg_value`` for each closed ``window`` and device type."""
        sums = self._table(spark, sink).read()
        closed_windows = _with_window(sums, self.window).filter(
            _is_window_closed(sums, self.lateness)
        )
        average = try_divide("value_sum", "value_rows").alias("avg_value")
        return closed_windows.select("window", "device_type", "event_rows", average)

    def _table(self, spark: SparkSession, sink: Sink) -> VersionedTable:
        def merge_partials(table: DataFrame | None, changes: DataFrame) -> DataFrame:
            return _aggregate_by_window(keep_all(table, changes), self.window)

        return VersionedTable(spark, sink.path, merge_partials)


def start_metrics_takeover(
    topic: Topic,
    commit_log: DataFrame,
    sink: Sink,
    window: str = WINDOW,
    lateness: str = WATERMARK_DELAY,
) -> StreamingQuery:
    """Resume the metrics of a stopped run whose checkpoint is lost, without duplicating windows.

    On the first start, the windows that the run left open are rebuilt from the messages covered
    by its commit log. They are saved with the new checkpoint and streamed once alongside the
    pending messages. Pending events for windows that the run had already closed are dropped.
    """
    spark = commit_log.sparkSession
    recovery_table = VersionedTable(spark, f"{sink.checkpoint}/open_windows")
    if not recovery_table.holds(0):
        events = _to_partial_aggregates(
            clean_messages(topic.read(spark)), *POSITION_COLUMNS
        )
        consumed_sums = materialize(
            _aggregate_by_window(
                filter_consumed_messages(events, commit_log, METRICS_SINK), window
            )
        )
        recovery_table.replace(
            _filter_open_windows(consumed_sums, consumed_sums, window, lateness), 0
        )
    open_windows = recovery_table.read()
    recovered = recovery_table.stream_snapshot()
    pending = clean_events(
        stream_from(topic, resume_offsets(commit_log, METRICS_SINK), sink)
    )
    partials = recovered.withColumn("recovered_rows", col("event_rows")).unionByName(
        _filter_open_windows(
            _to_partial_aggregates(pending), open_windows, window, lateness
        ),
        allowMissingColumns=True,
    )
    clock = StreamClock(lateness, window)
    recovered_rows = zeroifnull(F.sum("recovered_rows"))
    averages = (
        clock.watermarked(partials)
        .groupBy(tumbling_window(window), "device_type")
        .agg(
            recovered_rows.alias("recovered_events"),
            (F.sum("event_rows") - recovered_rows).alias("new_events"),
            try_divide(F.sum("value_sum"), F.sum("value_rows")).alias("avg_value"),
        )
    )
    return sink.append(clock.in_true_time(averages))


def _to_partial_aggregates(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each event to a partial aggregate that can be merged with per-window sums."""
    sums = (lit(1).cast("long"), col("value").isNotNull().cast("long"), col("value"))
    partials = events.withColumns(dict(zip(_SUM_COLUMNS, sums)))
    return partials.select(*extra_columns, "device_type", "event_time", *_SUM_COLUMNS)


def _aggregate_by_window(partials: DataFrame, window: str) -> DataFrame:
    """Sum partial aggregates by window and device type, keeping the latest event time."""
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    grouped = partials.groupBy(tumbling_window(window), "device_type")
    return grouped.agg(F.max("event_time").alias("event_time"), *sums).drop("window")


def _with_window(partials: DataFrame, window: str) -> DataFrame:
    return partials.select("*", tumbling_window(window))


def _is_window_closed(watermark_source: DataFrame, lateness: str) -> Column:
    """Check whether ``window`` ends at or before the source's watermark; false if it has none."""
    watermark = shift_timestamp(
        collect_timestamp_literal(watermark_source, F.max("event_time")),
        -parse_interval(lateness),
    )
    return coalesce(col("window.end") <= watermark, lit(False))


def _filter_open_windows(
    partials: DataFrame, watermark_source: DataFrame, window: str, lateness: str
) -> DataFrame:
    return (
        _with_window(partials, window)
        .filter(~_is_window_closed(watermark_source, lateness))
        .drop("window")
    )
