"""Individual steps of the ingest job and daily report, runnable in isolation for inspection."""

from collections.abc import Iterator
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    md5,
    try_validate_utf8,
    when,
)

from pulsemill.functions import measures, payloads, times
from pulsemill.jobs.publish import start_publishing
from pulsemill.jobs.validate import run_validation
from pulsemill.operators import events, quality, report, windows
from pulsemill.plans import tables
from pulsemill.plans.streams.queries import RESTARTED_AT, SUBSCRIBED_AT, stream_ingest
from pulsemill.schema import DAY_AND_TYPE, PAYLOAD_FIELDS, POSITION_COLUMNS
from pulsemill.skew.lookup import null_safe_join
from pulsemill.sources.tables import (
    read_csv_report,
    read_table,
    write_csv_report,
    write_table,
)
from pulsemill.sources.topics import FolderTopic, replay_messages
from pulsemill.sources.versioned import VersionedTable
from pulsemill.streaming.ingest import IngestJob
from pulsemill.streaming.running import await_query
from pulsemill.streaming.sinks import Sink
from pulsemill.workspace import materialize, new_folder_path

# Sources and sinks


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's raw messages and return their metadata and payload hashes."""
    sink = Sink.under(new_folder_path(spark, "stream"), "archive")
    await_query(sink.append(tables.topic(data_dir).stream(spark)))
    archived_df = FolderTopic(sink.path).read(spark)
    return archived_df.select(
        *POSITION_COLUMNS, "broker_time", md5("value").alias("payload_md5")
    )


def republish_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clean events to a second topic, then read and decode that topic."""
    root = new_folder_path(spark, "stream")
    output_topic = FolderTopic(f"{root}/topic")
    stream = events.clean_events(tables.topic(data_dir).stream(spark))
    await_query(start_publishing(stream, output_topic, root))
    return events.clean_events(output_topic.read(spark))


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table with its stored schema."""
    return tables.stored_events(spark, data_dir)


def event_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clean events to a table partitioned by day and read them back."""
    ingest = IngestJob(new_folder_path(spark, "ingest"), by_day=True)
    await_query(ingest.start_events(tables.topic(data_dir).stream(spark)))
    return ingest.read_events(spark)


def window_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream closed windows to the metrics table and read them back."""
    ingest = IngestJob(new_folder_path(spark, "ingest"))
    await_query(ingest.start_metrics(tables.topic(data_dir).stream(spark)))
    return windows.flatten_window(ingest.read_metrics(spark))


def csv_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily statistics as one CSV file, and read it back."""
    stats_df = materialize(report.daily_statistics(_report_input(spark, data_dir)))
    path = new_folder_path(spark, "report")
    write_csv_report(stats_df, path, DAY_AND_TYPE)
    return read_csv_report(spark, path, stats_df.schema)


def store_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics, including the window struct, to the object store and read them back."""
    stored_df = write_table(
        tables.window_history(spark, data_dir), tables.new_store_folder(spark)
    )
    return windows.flatten_window(stored_df)


def validate_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job on the event table."""
    return run_validation(spark, tables.path(data_dir, "stored_events"), preview=0)


# Parsing and cleaning


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload to a string, or null if it is not valid UTF-8."""
    text = try_validate_utf8(payloads.decode_payload(col("value")))
    return tables.messages(spark, data_dir).select(
        *POSITION_COLUMNS, text.alias("payload")
    )


def parse_event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload into its fields and flag whether it is a JSON object."""
    parsed_df = events.flatten_event(
        events.parse_event_json(tables.messages(spark, data_dir))
    )
    return parsed_df.select(*POSITION_COLUMNS, "is_object", *PAYLOAD_FIELDS)


def flatten_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the topic's raw events into the six export columns."""
    parsed_df = events.flatten_event(
        events.parse_event_json(tables.messages(spark, data_dir))
    )
    return parsed_df.filter("is_object").select(*PAYLOAD_FIELDS)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored event's timestamp string into ``event_time``."""
    parsed_df = events.with_event_time(tables.stored_events(spark, data_dir))
    return parsed_df.select("event_id", "event_timestamp", "event_time")


def ensure_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing ``event_time`` and ``event_date`` columns to the export."""
    return events.with_event_date(
        events.ensure_event_time(tables.exported_events(spark, data_dir))
    )


def derive_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC date of each stored event."""
    dated_df = events.with_event_date(tables.stored_events(spark, data_dir))
    return dated_df.select("event_id", "event_time", "event_date")


def filter_valid_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported events with a parseable timestamp."""
    export_df = tables.exported_events(spark, data_dir)
    return events.filter_valid_time(events.with_event_time(export_df))


def filter_positive_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported events with a positive duration."""
    return events.filter_positive_duration(tables.exported_events(spark, data_dir))


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored event's time as the timestamp string used in published messages."""
    text = times.format_event_time(col("event_time")).alias("event_timestamp")
    return tables.stored_events(spark, data_dir).select("event_id", text)


def encode_event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the exported events to JSON messages and parse them back as a consumer would."""
    encoded_df = events.encode_events(tables.exported_events(spark, data_dir))
    return events.parse_event_json(encoded_df).select("event.*")


# Daily report


def filter_report_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events that pass the report's revalidation of time and duration."""
    return events.with_event_date(
        events.valid_events(tables.stored_events(spark, data_dir))
    )


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean duration per day and device type, including outliers."""
    return report.daily_moments(_report_input(spark, data_dir)).drop("std_duration")


def daily_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of duration per day and device type."""
    return report.daily_moments(_report_input(spark, data_dir)).drop("mean_duration")


def daily_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct event IDs per day and device type before outlier removal."""
    return report.daily_volume(_report_input(spark, data_dir))


def min_volume_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups whose distinct event count meets the minimum volume threshold."""
    return report.filter_min_volume(daily_distinct_events(spark, data_dir))


def attach_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to the duration statistics for its day and device type."""
    df = _report_input(spark, data_dir)
    return report.attach_daily_stats(df, report.daily_moments(df))


def absolute_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duration's absolute deviation from its group mean, with the outlier threshold."""
    deviation = measures.absolute_deviation(col("event_duration"), col("mean_duration"))
    threshold = report.DEFAULT_RULES.sigmas * col("std_duration")
    return attach_daily_stats(spark, data_dir).select(
        *report.REPORT_COLUMNS,
        deviation.alias("deviation"),
        threshold.alias("allowed_deviation"),
    )


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duration outliers without applying the minimum volume filter."""
    return report.trim_outliers(attach_daily_stats(spark, data_dir)).select(
        *report.REPORT_COLUMNS
    )


def daily_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95th percentile of duration per group after outlier removal."""
    return report.daily_percentile(trim_outliers(spark, data_dir))


def daily_distinct_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct event IDs per group after outlier removal."""
    return report.daily_volume(trim_outliers(spark, data_dir), "events_after_filter")


def attach_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each group's percentile to its volume before outlier removal."""
    volume_df = daily_distinct_events(spark, data_dir)
    return report.attach_daily_volume(daily_percentile(spark, data_dir), volume_df)


def report_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report columns for all groups, including those below the minimum volume."""
    df = _report_input(spark, data_dir)
    return report.report_projection(report.trimmed_groups(df, report.daily_moments(df)))


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report in its output sort order without writing it."""
    return report.sort_report(
        report.daily_report(tables.stored_events(spark, data_dir))
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 report rows in output sort order, before the minimum volume filter."""
    return quality.preview_rows(report_projection(spark, data_dir), 50, DAY_AND_TYPE)


# Windows and streaming


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored event with a non-null event time to a one-minute tumbling window."""
    stored_df = tables.stored_events(spark, data_dir)
    windowed_df = stored_df.select(windows.tumbling_window(), "event_id", "event_time")
    return windows.flatten_window(windowed_df)


def window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute averages over the whole topic in batch mode, without a watermark."""
    clean_df = events.clean_events(tables.messages(spark, data_dir))
    return windows.flatten_window(windows.window_average(clean_df))


def event_time_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows not yet closed by the watermark once the metrics query has caught up."""
    ingest = IngestJob(new_folder_path(spark, "ingest"))
    await_query(ingest.start_metrics(tables.topic(data_dir).stream(spark)))
    return windows.flatten_window(ingest.open_windows(spark))


def finalize_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emitted windows, flagging those that closed before a restart."""
    ingest = IngestJob(new_folder_path(spark, "ingest"))
    snapshots = []
    for messages in _replay_topic_streams(spark, data_dir, ingest.root, RESTARTED_AT):
        await_query(ingest.start_metrics(messages))
        snapshots.append(ingest.read_metrics(spark))
    first_run_df = snapshots[0].select(
        "window", "device_type", lit(True).alias("before_restart")
    )
    flagged_df = null_safe_join(
        snapshots[-1], first_run_df, ["window", "device_type"], "left"
    )
    return windows.flatten_window(flagged_df.fillna(False, ["before_restart"]))


def late_event_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows missing from the metrics because all their events arrived too late."""
    ingest = IngestJob(new_folder_path(spark, "ingest"))
    for messages in _replay_topic_streams(spark, data_dir, ingest.root, RESTARTED_AT):
        ingest.run(messages)
    accepted_df = ingest.read_metrics(spark).unionByName(ingest.open_windows(spark))
    reconciled_df = windows.reconcile_windows(ingest.read_events(spark), accepted_df)
    return windows.flatten_window(
        reconciled_df.filter(~col("closed")).drop("closed", "avg_value")
    )


def micro_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in three chunks and summarize the clean events in each micro-batch."""
    root = new_folder_path(spark, "stream")
    sink = Sink.under(root, "batches")
    summary_table = VersionedTable(spark, sink.path)

    def upsert_batch_summary(batch_df: DataFrame, batch_id: int) -> None:
        summary_df = batch_df.groupBy(lit(batch_id).cast("long").alias("batch_id")).agg(
            count("*").alias("clean_events"),
            F.min("broker_time").alias("first_arrival"),
            F.max("broker_time").alias("last_arrival"),
        )
        summary_table.upsert(summary_df, batch_id)

    for messages in _replay_topic_streams(
        spark, data_dir, root, SUBSCRIBED_AT, RESTARTED_AT
    ):
        await_query(
            sink.for_each_batch(events.clean_messages(messages), upsert_batch_summary)
        )
    return summary_table.read()


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event table after a mid-stream restart and a second restart with no new input."""
    ingest = IngestJob(new_folder_path(spark, "ingest"))
    for messages in _replay_topic_streams(spark, data_dir, ingest.root, RESTARTED_AT):
        await_query(ingest.start_events(messages))
    await_query(ingest.start_events(messages))
    return ingest.read_events(spark)


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one stream to the events, metrics and quarantine sinks and count rows per sink."""
    ingest = IngestJob(new_folder_path(spark, "ingest"), keep_rejects=True)
    ingest.run(tables.topic(data_dir).stream(spark))
    sinks = {
        "events": ingest.events,
        "metrics": ingest.metrics,
        "quarantine": ingest.quarantine,
    }
    counts = (
        read_table(spark, sink.path).agg(
            lit(name).alias("sink_name"), count("*").alias("rows")
        )
        for name, sink in sinks.items()
    )
    return reduce(DataFrame.union, counts)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingest job's stored events and emitted windows per device type."""
    is_closed = col("closed")
    return (
        stream_ingest(spark, data_dir)
        .groupBy("device_type")
        .agg(
            F.sum("event_rows").alias("event_rows"),
            count_if(is_closed).alias("closed_windows"),
            count_if(~is_closed).alias("open_windows"),
            F.max(when(is_closed, col("window_end"))).alias("published_until"),
        )
    )


def _report_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.report_input(tables.stored_events(spark, data_dir)).select(
        *report.REPORT_COLUMNS
    )


def _replay_topic_streams(
    spark: SparkSession, data_dir: str, root: str, *pauses: datetime
) -> Iterator[DataFrame]:
    for topic in replay_messages(
        tables.messages(spark, data_dir), f"{root}/topic", pauses
    ):
        yield topic.stream(spark)
