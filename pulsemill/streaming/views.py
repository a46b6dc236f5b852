"""Materialized views, each maintained by one streaming query separate from the ingest job."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulsemill.operators import devices, traffic, windows
from pulsemill.operators.events import clean_messages
from pulsemill.schema import SENSOR_KEYS
from pulsemill.sources.tables import read_table
from pulsemill.sources.versioned import VersionedTable, merge_latest_by_key
from pulsemill.streaming.metrics import CorrectedMetrics
from pulsemill.streaming.silences import SilenceMonitor
from pulsemill.streaming.sinks import Sink
from pulsemill.streaming.statistics import DailyStatistics

Operator = Callable[[DataFrame], DataFrame]


class View(Protocol):
    """A materialized view derived only from the message stream."""

    def start(self, messages: DataFrame, sink: Sink) -> StreamingQuery:
        """Start the query that maintains the view, or resume it from its checkpoint."""

    def read(self, spark: SparkSession, sink: Sink) -> DataFrame:
        """Read the view as of the last completed batch."""


@dataclass(frozen=True)
class WindowedView:
    """An aggregate of clean events over event-time windows, each appended once when it closes."""

    aggregate: Operator
    clock: windows.StreamClock = windows.StreamClock()

    def start(self, messages: DataFrame, sink: Sink) -> StreamingQuery:
        """Start or resume the view; open windows are restored from the checkpoint."""
        events = self.clock.watermarked(clean_messages(messages))
        return sink.append(self.clock.in_true_time(self.aggregate(events)))

    def read(self, spark: SparkSession, sink: Sink) -> DataFrame:
        """Read the windows closed so far."""
        return read_table(spark, sink.path)


@dataclass(frozen=True)
class RunningView:
    """A running aggregate of all messages, with changed rows upserted after each batch."""

    aggregate: Operator
    keys: tuple[str, ...]

    def start(self, messages: DataFrame, sink: Sink) -> StreamingQuery:
        """Start or resume the view without double-counting messages."""
        table = self._table(messages.sparkSession, sink)
        return sink.update(table, self.aggregate(messages), table.upsert)

    def read(self, spark: SparkSession, sink: Sink) -> DataFrame:
        """Read the aggregate as of the last completed batch."""
        return self._table(spark, sink).read()

    def _table(self, spark: SparkSession, sink: Sink) -> VersionedTable:
        return VersionedTable(spark, sink.path, merge_latest_by_key(self.keys))


DEDUPLICATED_AVERAGES = WindowedView(windows.deduplicated_window_average)
SLIDING_AVERAGES = WindowedView(windows.sliding_summary)
WINDOW_PERCENTILES = WindowedView(windows.window_percentile)
DEVICE_SESSIONS = WindowedView(windows.device_sessions)

PARTITION_TOTALS = RunningView(traffic.partition_totals, ("partition_id",))
INGEST_RATES = RunningView(traffic.ingest_rates, ("minute_start",))
LATEST_READINGS = RunningView(devices.latest_readings, SENSOR_KEYS)

CORRECTED_METRICS = CorrectedMetrics()
DAILY_STATISTICS = DailyStatistics()
SILENCES = SilenceMonitor()
