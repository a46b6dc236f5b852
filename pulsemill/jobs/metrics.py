"""Jobs that backfill and correct the window metrics for late-arriving events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsemill.operators.events import clean_messages, ensure_event_time, valid_events
from pulsemill.operators.lateness import ALLOWED_LATENESS, window_timeliness
from pulsemill.operators.windows import WINDOW, window_average
from pulsemill.sources.tables import read_table, write_table
from pulsemill.sources.versioned import VersionedTable, merge_latest_by_key
from pulsemill.workspace import materialize

_WINDOW_KEY = ("window", "device_type")


def backfill_metrics(
    spark: SparkSession, events_path: str, output: str, window: str = WINDOW
) -> DataFrame:
    """Rebuild the metrics table from stored events, including late events and the latest windows."""
    events = valid_events(ensure_event_time(read_table(spark, events_path)))
    return write_table(window_average(events, window), output, inputs=[events_path])


def correct_late_windows(
    messages: DataFrame, output: str, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Upsert the corrected average of each window with late events, and return each one's error.

    An empty ``output`` is first initialized with the metrics of on-time events; later runs upsert
    new windows along with the corrections. ``messages`` must contain all events for the windows
    they cover. Use :func:`get_corrected_metrics_table` to read the table.
    """
    table = get_corrected_metrics_table(messages.sparkSession, output)
    windows = materialize(window_timeliness(clean_messages(messages), allowed_lateness))
    corrections = windows.filter(col("late_events") > 0)
    updates = windows
    if table.version() is None:
        published = windows.filter(col("on_time_events") > 0)
        table.replace(
            published.select(*_WINDOW_KEY, col("published_avg").alias("avg_value")), 0
        )
        updates = corrections
    averages = updates.select(*_WINDOW_KEY, col("corrected_avg").alias("avg_value"))
    table.upsert(averages, table.version() + 1)
    return corrections


def get_corrected_metrics_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the metrics table maintained by :func:`correct_late_windows`."""
    return VersionedTable(spark, path, merge_latest_by_key(_WINDOW_KEY))
