"""Queries that run each maintenance job on the stored tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs import metrics, upkeep
from pulsemill.operators.events import rejected_messages
from pulsemill.operators.salvage import salvage_events
from pulsemill.operators.windows import flatten_window
from pulsemill.plans import tables
from pulsemill.workspace import new_folder_path

RETAINED_FROM = datetime(2025, 3, 27, tzinfo=timezone.utc)


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event table, keeping the latest record for each event ID."""
    return upkeep.deduplicate_table(
        spark, _events(data_dir), new_folder_path(spark, "deduplicated")
    )


def merge_exported_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export's new events into the event table and count them per day and device type."""
    export_path = tables.path(data_dir, "exported_events")
    return upkeep.merge_export(
        spark, _events(data_dir), export_path, new_folder_path(spark, "merged")
    )


def salvage_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected events with safely repairable fields, e.g. quoted numbers or epoch times."""
    return salvage_events(rejected_messages(tables.messages(spark, data_dir)))


def repair_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair event times that are missing or parsed in the wrong time zone; return the changes."""
    return upkeep.repair_table(
        spark, _events(data_dir), new_folder_path(spark, "repaired")
    )


def compact_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the event table into a few files partitioned by day and summarize each day."""
    return upkeep.compact_table(
        spark, _events(data_dir), new_folder_path(spark, "compacted")
    )


def expire_old_events(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETAINED_FROM
) -> DataFrame:
    """Replace events before ``cutoff`` with hourly rollups; return an hourly view of both tiers."""
    return upkeep.expire_events(
        spark, _events(data_dir), new_folder_path(spark, "expired"), cutoff
    )


def sample_events_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic sample of 200 rows per day and device type for local query testing."""
    return upkeep.sample_table(
        spark, _events(data_dir), new_folder_path(spark, "sample")
    )


def object_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the event table to the object store and read it back unchanged."""
    return upkeep.copy_table(spark, _events(data_dir), tables.new_store_folder(spark))


def backfill_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one-minute averages from the stored events, including late arrivals."""
    output_path = new_folder_path(spark, "metrics")
    return flatten_window(
        metrics.backfill_metrics(spark, _events(data_dir), output_path)
    )


def correct_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the averages that missed late events and report the size of each correction."""
    messages = tables.messages(spark, data_dir)
    output_path = new_folder_path(spark, "metrics")
    return flatten_window(metrics.correct_late_windows(messages, output_path)).drop(
        "window_end"
    )


def _events(data_dir: str) -> str:
    return tables.path(data_dir, "stored_events")
