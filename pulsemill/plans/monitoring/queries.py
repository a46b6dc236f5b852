"""Monitoring queries for the topic, its consumers and the published metrics."""

from pyspark.sql import DataFrame, SparkSession

from pulsemill.operators import latency, lateness, level_shifts, offsets, series
from pulsemill.operators.events import clean_messages
from pulsemill.plans import tables


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per sink and partition at each batch commit."""
    messages = tables.positions(spark, data_dir)
    commit_log = tables.sink_batches(spark, data_dir)
    return offsets.consumer_lag(messages, commit_log)


def processing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute broker-to-commit latency per sink and minute."""
    messages = tables.positions(spark, data_dir)
    commit_log = tables.sink_batches(spark, data_dir)
    return latency.processing_latency(messages, commit_log)


def sink_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that reached both sinks, only one or neither."""
    messages = tables.positions(spark, data_dir)
    commit_log = tables.sink_batches(spark, data_dir)
    return offsets.sink_coverage(messages, commit_log)


def sink_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past and ongoing commit gaps over ten minutes per sink, with any catch-up batch."""
    commit_log = tables.sink_batches(spark, data_dir)
    return offsets.sink_stalls(tables.positions(spark, data_dir), commit_log)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the topic, which may indicate message loss."""
    return offsets.offset_gaps(tables.positions(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile broker arrival delays per device type against the two-minute watermark delay."""
    return lateness.delay_profile(clean_messages(tables.messages(spark, data_dir)))


def redelivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure redelivery delays to determine how long to retain deduplication state."""
    return lateness.redelivery_delays(clean_messages(tables.messages(spark, data_dir)))


def watermark_delay_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each candidate watermark delay would drop from the metrics."""
    return lateness.watermark_losses(clean_messages(tables.messages(spark, data_dir)))


def device_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clock skew and out-of-order event counts per device."""
    return lateness.audit_clock_skew(clean_messages(tables.messages(spark, data_dir)))


def window_average_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published averages over three standard deviations from the prior 30-minute baseline."""
    return series.level_alerts(tables.window_history(spark, data_dir))


def window_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each device type's published averages at level change points."""
    return level_shifts.level_segments(tables.window_history(spark, data_dir))
