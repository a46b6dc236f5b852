"""Queries that run each streaming job over the archived topic until it has caught up."""

import os
import uuid
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pulsemill.functions.payloads import decode_payload
from pulsemill.jobs import publish
from pulsemill.jobs.flow import run_pipeline
from pulsemill.operators.events import parse_event_json
from pulsemill.operators.offsets import latest_offsets
from pulsemill.operators.windows import flatten_window, reconcile_windows
from pulsemill.plans import tables
from pulsemill.skew.lookup import null_safe_join
from pulsemill.sources.tables import read_table
from pulsemill.sources.topics import FolderTopic, KafkaTopic, replay_messages
from pulsemill.streaming import alerts, metrics, refresh, subscriptions, upserts, views
from pulsemill.streaming.ingest import IngestJob
from pulsemill.streaming.running import await_query
from pulsemill.streaming.sinks import Sink
from pulsemill.workspace import new_folder_path

SUBSCRIBED_AT = datetime(2025, 4, 3, tzinfo=timezone.utc)
RESTARTED_AT = datetime(2025, 4, 3, 2, 0, 30, tzinfo=timezone.utc)
FILES_PER_BATCH = 256


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and reconcile every window that has events against the metrics."""
    ingest = IngestJob(new_folder_path(spark, "ingest"))
    ingest.run(tables.topic(data_dir).stream(spark))
    return _reconcile_ingest_output(spark, ingest)


def stream_ingest_restart(
    spark: SparkSession, data_dir: str, restarted_at: datetime = RESTARTED_AT
) -> DataFrame:
    """Stop and restart the ingest job to show which windows missed late events."""
    ingest = IngestJob(new_folder_path(spark, "ingest"))
    for topic in replay_messages(
        tables.messages(spark, data_dir), f"{ingest.root}/topic", [restarted_at]
    ):
        ingest.run(topic.stream(spark))
    return (
        _reconcile_ingest_output(spark, ingest)
        .drop("window_end")
        .withColumnRenamed("closed", "in_metrics")
    )


def stream_corrected_metrics(
    spark: SparkSession, data_dir: str, restarted_at: datetime = RESTARTED_AT
) -> DataFrame:
    """Update window averages over two runs and flag those the second run added or corrected."""
    view = views.CORRECTED_METRICS
    root = new_folder_path(spark, "stream")
    snapshots = []
    sink = Sink.under(root, "metrics")
    for topic in replay_messages(
        tables.messages(spark, data_dir), f"{root}/topic", [restarted_at]
    ):
        await_query(view.start(topic.stream(spark), sink))
        snapshots.append(view.read(spark, sink))
    join_keys = ("window", "device_type")
    first_run_count = col("first_rows")
    first_run_df = snapshots[0].toDF(*join_keys, "first_rows", "first_avg")
    status = (
        when(first_run_count.isNull(), "added")
        .when(col("event_rows") > first_run_count, "corrected")
        .otherwise("kept")
    )
    diff_df = null_safe_join(snapshots[-1], first_run_df, join_keys, "left").withColumn(
        "status", status
    )
    return flatten_window(diff_df).drop("window_end", "first_rows")


def take_over_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a metrics run after checkpoint loss and return the windows it had not emitted."""
    sink = _new_sink(spark, "metrics")
    commit_log = tables.sink_batches(spark, data_dir)
    await_query(
        metrics.start_metrics_takeover(tables.topic(data_dir), commit_log, sink)
    )
    return flatten_window(read_table(spark, sink.path)).drop("window_end")


def stream_clean_events(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Write all valid events to the event table in bounded micro-batches and read them back."""
    ingest = IngestJob(new_folder_path(spark, "ingest"))
    topic = replace(tables.topic(data_dir), files_per_batch=files_per_batch)
    await_query(ingest.start_events(topic.stream(spark)))
    return ingest.read_events(spark)


def ingest_to_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, validate the metrics, and build the report from the ingested events."""
    return run_pipeline(spark, tables.topic(data_dir), new_folder_path(spark, "flow"))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that ingest rejects and return each with its rejection reason."""
    ingest = IngestJob(new_folder_path(spark, "ingest"))
    await_query(ingest.start_quarantine(tables.topic(data_dir).stream(spark)))
    return read_table(spark, ingest.quarantine.path).drop("payload")


def subscribe_from_latest(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Consume from the latest offsets as of ``subscribed_at`` and return per-partition totals."""
    sink = _new_sink(spark, "partition_totals")
    offsets = latest_offsets(tables.positions(spark, data_dir), subscribed_at)
    messages = subscriptions.stream_from(tables.topic(data_dir), offsets, sink)
    await_query(views.PARTITION_TOTALS.start(messages, sink))
    return views.PARTITION_TOTALS.read(spark, sink)


def resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from a stopped ingest run's committed offsets and write the remaining events."""
    sink = _new_sink(spark, "pending_events")
    commit_log = tables.sink_batches(spark, data_dir)
    await_query(subscriptions.start_takeover(tables.topic(data_dir), commit_log, sink))
    return read_table(spark, sink.path)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event table to a file-backed topic and return each payload with its fields."""
    topic = FolderTopic(new_folder_path(spark, "topic"))
    publish.publish_events(tables.stored_events(spark, data_dir), topic)
    text = decode_payload(col("payload")).alias("payload")
    return parse_event_json(topic.read(spark)).select("event.*", text)


def live_broker_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event table to a new topic, ingest it, and count lost events per device type.

    Uses the Kafka brokers in ``PULSEMILL_BROKERS``. If unset, falls back to a file-backed topic,
    which tests encoding and ingestion but not broker delivery.
    """
    root = new_folder_path(spark, "delivery")
    if servers := os.environ.get("PULSEMILL_BROKERS"):
        topic = KafkaTopic(
            servers, f"delivery-check-{uuid.uuid4().hex}", starting="earliest"
        )
    else:
        topic = FolderTopic(f"{root}/topic")
    return publish.check_delivery(tables.stored_events(spark, data_dir), topic, root)


def upsert_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream into the event table by event ID so that redeliveries are idempotent."""
    sink = _new_sink(spark, "events")
    messages = tables.topic(data_dir).stream(spark)
    history = tables.stored_events(spark, data_dir)
    await_query(upserts.start_event_upserts(messages, history, sink))
    return upserts.read_upserted_events(spark, sink)


def refresh_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored events' report from the stream, recomputing only the affected groups."""
    sink = _new_sink(spark, "daily_report")
    messages = tables.topic(data_dir).stream(spark)
    history = tables.stored_events(spark, data_dir)
    await_query(refresh.start_report_refresh(messages, history, sink))
    return refresh.read_refreshed_report(spark, sink)


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming durations over three standard deviations from their type's baseline."""
    sink = _new_sink(spark, "alerts")
    messages = tables.topic(data_dir).stream(spark)
    history = tables.stored_events(spark, data_dir)
    await_query(alerts.start_outlier_alerts(messages, history, sink))
    return read_table(spark, sink.path)


def stream_dedup_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute averages after deduplicating redelivered events."""
    closed_windows_df = _run_and_read_view(spark, data_dir, views.DEDUPLICATED_AVERAGES)
    return flatten_window(closed_windows_df).drop("window_end")


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average measurements per device type over five-minute windows that slide every minute."""
    return flatten_window(_run_and_read_view(spark, data_dir, views.SLIDING_AVERAGES))


def stream_window_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p95 duration and the active device count per device type and five-minute window."""
    return flatten_window(
        _run_and_read_view(spark, data_dir, views.WINDOW_PERCENTILES)
    ).drop("window_end")


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's closed sessions, split by inactivity gaps of more than five minutes."""
    return _run_and_read_view(spark, data_dir, views.DEVICE_SESSIONS)


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's daily statistics and volume gate, kept current as events arrive."""
    return _run_and_read_view(spark, data_dir, views.DAILY_STATISTICS)


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per sensor; late events never overwrite a newer reading."""
    return _run_and_read_view(spark, data_dir, views.LATEST_READINGS)


def stream_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices that were inactive for more than 30 minutes and when they resumed."""
    return _run_and_read_view(spark, data_dir, views.SILENCES)


def ingest_rate_and_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, bytes and rejects per arrival minute for the ingestion dashboards."""
    return _run_and_read_view(spark, data_dir, views.INGEST_RATES)


def _new_sink(spark: SparkSession, name: str) -> Sink:
    return Sink.under(new_folder_path(spark, "stream"), name)


def _run_and_read_view(
    spark: SparkSession, data_dir: str, view: views.View
) -> DataFrame:
    sink = _new_sink(spark, "view")
    await_query(view.start(tables.topic(data_dir).stream(spark), sink))
    return view.read(spark, sink)


def _reconcile_ingest_output(spark: SparkSession, ingest: IngestJob) -> DataFrame:
    events_df = ingest.read_events(spark)
    metrics_df = ingest.read_metrics(spark)
    return flatten_window(reconcile_windows(events_df, metrics_df))
