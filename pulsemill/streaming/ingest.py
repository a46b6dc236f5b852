"""Streaming ingest job that writes messages to a clean events table and a window metrics table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from pulsemill.operators import windows
from pulsemill.operators.events import (
    clean_events_with_metrics,
    rejected_messages,
    with_event_date,
)
from pulsemill.schema import EVENT_SCHEMA
from pulsemill.sources.tables import read_table
from pulsemill.streaming.running import run_concurrently
from pulsemill.streaming.sinks import Sink

# Output folders, relative to the deployment root.
EVENTS_FOLDER = "raw_events"
METRICS_FOLDER = "stream_output"
REPORT_FOLDER = "analytics/p95_event_duration"
QUARANTINE_FOLDER = "quarantine"


@dataclass(frozen=True)
class IngestJob:
    """Streaming ingest job that writes all its outputs under one root.

    Each output is a separate query with its own checkpoint. The events table receives every clean
    event, however late. The metrics query emits each window once and drops events that arrive
    afterwards. Rejected messages are counted in each batch's progress report.

    Attributes:
        root: The folder or bucket for the outputs and checkpoints.
        every: The trigger interval of a continuous run. None processes available data and stops.
        window: The duration of a metrics window.
        lateness: The watermark delay, i.e. how long a window stays open for late events.
        by_day: Whether to partition the events table by UTC date.
        keep_rejects: Whether to write rejected messages to a quarantine table.
    """

    root: str
    every: str | None = None
    window: str = windows.WINDOW
    lateness: str = windows.WATERMARK_DELAY
    by_day: bool = False
    keep_rejects: bool = False

    @property
    def events(self) -> Sink:
        """The sink for clean events."""
        return Sink.under(self.root, EVENTS_FOLDER, self.every)

    @property
    def metrics(self) -> Sink:
        """The sink for the metrics of closed windows."""
        return Sink.under(self.root, METRICS_FOLDER, self.every)

    @property
    def quarantine(self) -> Sink:
        """The sink for rejected messages."""
        return Sink.under(self.root, QUARANTINE_FOLDER, self.every)

    def start_events(self, messages: DataFrame) -> StreamingQuery:
        """Append every clean event to the events table."""
        return self._store(clean_events_with_metrics(messages))

    def start_metrics(self, messages: DataFrame) -> StreamingQuery:
        """Append each window's average to the metrics table when the window closes."""
        return self._average(clean_events_with_metrics(messages))

    def start_quarantine(self, messages: DataFrame) -> StreamingQuery:
        """Append every rejected message with its rejection reason and raw payload."""
        return self.quarantine.append(rejected_messages(messages))

    def run(self, messages: DataFrame) -> None:
        """Run all output queries until the input is exhausted or one of them stops or fails."""
        events = clean_events_with_metrics(messages)
        query_factories = [partial(self._average, events), partial(self._store, events)]
        if self.keep_rejects:
            query_factories.append(partial(self.start_quarantine, messages))
        run_concurrently(query_factories, self.events.is_continuous)

    def read_events(self, spark: SparkSession) -> DataFrame:
        """Read committed events with an explicit schema, as a partitioned table may have no files."""
        partition_fields = (
            [StructField("event_date", DateType())] if self.by_day else []
        )
        return spark.read.schema(
            StructType([*EVENT_SCHEMA, *partition_fields])
        ).parquet(self.events.path)

    def read_metrics(self, spark: SparkSession) -> DataFrame:
        """Read the committed window metrics."""
        return read_table(spark, self.metrics.path)

    def open_windows(self, spark: SparkSession) -> DataFrame:
        """Read the running averages of open windows from the metrics query's state store."""
        state = spark.read.format("statestore").load(self.metrics.checkpoint)
        average = try_divide("value.sum", "value.count").alias("avg_value")
        return self._clock.in_true_time(
            state.select("key.window", "key.device_type", average)
        )

    @property
    def _clock(self) -> windows.StreamClock:
        return windows.StreamClock(self.lateness, self.window)

    def _store(self, events: DataFrame) -> StreamingQuery:
        if self.by_day:
            return self.events.append(
                with_event_date(events), partition_by=["event_date"]
            )
        return self.events.append(events)

    def _average(self, events: DataFrame) -> StreamingQuery:
        averages = windows.window_average(self._clock.watermarked(events), self.window)
        return self.metrics.append(self._clock.in_true_time(averages))
