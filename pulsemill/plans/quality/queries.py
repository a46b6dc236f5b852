"""Data quality checks for stored tables and device payloads."""

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.validate import run_validation
from pulsemill.operators import quality, sensors, series
from pulsemill.operators.events import parse_messages
from pulsemill.plans import tables
from pulsemill.schema import EVENT_COLUMNS, POSITION_COLUMNS


def validate_window_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job: scan all metrics and report each column's type and null count."""
    return run_validation(spark, tables.path(data_dir, "window_history"))


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into typed columns, keeping its topic position for traceability."""
    return parse_messages(tables.messages(spark, data_dir)).select(
        *POSITION_COLUMNS, *EVENT_COLUMNS
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payload fields and JSON types, flagging those that ingestion ignores or sets to null."""
    return quality.schema_drift(tables.messages(spark, data_dir))


def device_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message rejection rates and reasons per device."""
    return quality.reject_rates(tables.messages(spark, data_dir))


def profile_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily row, null and distinct counts for each column of the event table."""
    return quality.daily_profile(tables.stored_events(spark, data_dir))


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids, distinguishing redeliveries from conflicting versions."""
    return quality.find_duplicate_ids(tables.stored_events(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors stuck at a constant value, which distorts the averages."""
    return sensors.stuck_runs(tables.stored_events(spark, data_dir))


def sensor_peer_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each sensor's bias relative to its peers to identify those needing calibration."""
    return sensors.peer_offsets(tables.stored_events(spark, data_dir))


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows published more than once and report whether the duplicates conflict."""
    return series.find_duplicate_windows(tables.window_history(spark, data_dir))


def window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each device type's published per-minute metrics."""
    return series.window_gaps(tables.window_history(spark, data_dir))
