"""Tests that a small micro-batch reads and writes only a fraction of a large existing history."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, sha2, sin, timestamp_micros, unix_micros

from pulsemill.functions.times import timestamp_literal
from pulsemill.operators.events import encode_events
from pulsemill.skew import limits
from pulsemill.sources.tables import write_table
from pulsemill.sources.topics import FolderTopic
from pulsemill.streaming import alerts, refresh, upserts, views
from pulsemill.streaming.running import await_query
from pulsemill.streaming.sinks import Sink
from tests.builders import timestamp_at, messages, payload, settings

pytestmark = pytest.mark.usefixtures("few_state_stores")

DAYS, EVENTS_PER_DAY = 60, 1000
# Scale down the row group size and broadcast threshold so they are realistic relative to the test data.
SCALED_DOWN_CONF = {"parquet.block.size": "65536", limits.BROADCAST_BYTES_KEY: "100000"}


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Return synthetic events ordered by event time, each with a unique device ID."""
    elapsed_micros = col("id") * (86_400_000_000 // EVENTS_PER_DAY)
    events_df = spark.range(DAYS * EVENTS_PER_DAY, numPartitions=2).select(
        sha2(col("id").cast("string"), 256).alias("event_id"),
        sha2(col("id").cast("string"), 224).alias("device_id"),
        lit("probe").alias("device_type"),
        lit("").alias("event_timestamp"),
        (col("id") % 97 + 1.0).alias("event_duration"),
        sin("id").alias("value"),
        timestamp_micros(
            unix_micros(timestamp_literal(timestamp_at())) + elapsed_micros
        ).alias("event_time"),
    )
    with settings(spark, SCALED_DOWN_CONF):
        return write_table(events_df, str(tmp_path_factory.mktemp("history")))


def get_file_io_bytes(spark):
    """Return the cumulative bytes read and written through Hadoop's local file system."""
    counters = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    return counters.getLong("bytesRead"), counters.getLong("bytesWritten")


def make_view_starter(view):
    return lambda stream_df, history_df, sink: view.start(stream_df, sink)


# The last two cases scan a table to look up devices, but do not sort or rewrite it.
@pytest.mark.parametrize(
    ("start", "most_read"),
    [
        pytest.param(
            make_view_starter(views.DAILY_STATISTICS), 0.2, id="daily statistics"
        ),
        pytest.param(
            make_view_starter(views.CORRECTED_METRICS), 0.1, id="corrected metrics"
        ),
        pytest.param(upserts.start_event_upserts, 0.01, id="upserts"),
        pytest.param(refresh.start_report_refresh, 0.4, id="refresh"),
        pytest.param(make_view_starter(views.SILENCES), 1.1, id="silences"),
        pytest.param(alerts.start_anomaly_scores, 1.1, id="anomaly scores"),
    ],
)
def test_small_micro_batch_has_bounded_io(spark, root, history, start, most_read):
    topic = FolderTopic(f"{root}/topic")
    sink = Sink.under(root, "view")
    with settings(spark, SCALED_DOWN_CONF):
        topic.publish(encode_events(history))
        await_query(start(topic.stream(spark), history, sink))
        stored_bytes = sum(
            file.stat().st_size for file in Path(sink.path).rglob("*.parquet")
        )
        query = start(
            topic.stream(spark), history, Sink.under(root, "view", "100 milliseconds")
        )
    on_time = payload(event_time=timestamp_at(days=DAYS))
    late = payload(event_time=timestamp_at(days=7))
    try:
        # Measure the second batch, because the first one after startup also loads the state.
        for batch in ([on_time], [on_time, late]):
            io_before = get_file_io_bytes(spark)
            topic.deliver(messages(spark, batch).coalesce(1))
            query.processAllAvailable()
        bytes_read, bytes_written = (
            current - initial
            for current, initial in zip(get_file_io_bytes(spark), io_before)
        )
    finally:
        query.stop()
    assert bytes_written < 0.05 * stored_bytes and bytes_read < most_read * stored_bytes


def test_ids_are_counted_once_after_state_eviction(spark, root, history):
    topic = FolderTopic(f"{root}/topic")
    sink = Sink.under(root, "view")
    first_day_df = history.filter(
        col("event_time") < timestamp_literal(timestamp_at(days=1))
    )
    new_event_df = first_day_df.limit(1).withColumn("event_id", lit("new"))
    for events_df in (history, first_day_df.union(new_event_df), new_event_df):
        topic.publish(encode_events(events_df))
        await_query(views.DAILY_STATISTICS.start(topic.stream(spark), sink))
    assert (
        spark.read.format("statestore").load(sink.checkpoint).count()
        == 3 * EVENTS_PER_DAY
    )
    first_day_stats = (
        views.DAILY_STATISTICS.read(spark, sink).orderBy("event_date").first()
    )
    assert first_day_stats["event_rows"] == 2 * EVENTS_PER_DAY + 2
    assert first_day_stats["events_per_day"] == EVENTS_PER_DAY + 1
