"""Test the ingest job across micro-batches, restarts and failures."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, raise_error

from pulsemill.sources.topics import FolderTopic
from pulsemill.streaming.ingest import IngestJob
from pulsemill.streaming.running import await_query, run_concurrently
from pulsemill.streaming.sinks import TRIGGER_INTERVAL
from tests.builders import timestamp_at, messages, payload
from tests.comparison import assert_rows_equal
from tests.faults import delete_last_commit

pytestmark = pytest.mark.usefixtures("few_state_stores")

# Micro-batches of (seconds after midnight, value). Values >= 1000 mark very late events.
DELIVERIES = (
    [(10, 10), (50, 20), (60, 40)],
    [(150, 50), (20, 30)],
    [(180, 60)],
    [(30, 1000), (70, 60)],
    [(220, 80)],
    [(80, 80), (40, 2000)],
    [(600, 1)],
)


@pytest.fixture
def topic(root):
    return FolderTopic(f"{root}/topic", files_per_batch=1)


def deliver(spark, topic, *batches):
    for readings in batches:
        payloads = [
            payload(event_time=timestamp_at(second), value=value)
            for second, value in readings
        ]
        topic.deliver(messages(spark, payloads).coalesce(1))


def count_queries_with_progress(spark):
    return sum(query.lastProgress is not None for query in spark.streams.active)


def expected_minute_averages(*averages):
    return [
        ((timestamp_at(minutes=n), timestamp_at(minutes=n + 1)), "probe", mean)
        for n, mean in enumerate(averages)
    ]


def test_late_events_are_dropped_using_previous_batch_watermark(spark, root, topic):
    deliver(spark, topic, *DELIVERIES)
    job = IngestJob(root)
    query = job.start_metrics(topic.stream(spark))
    await_query(query)
    assert_rows_equal(
        job.read_metrics(spark), expected_minute_averages(265.0, 60.0, 50.0, 70.0)
    )
    assert_rows_equal(
        job.open_windows(spark),
        [((timestamp_at(600), timestamp_at(660)), "probe", 1.0)],
    )
    states = [progress.stateOperators[0] for progress in query.recentProgress]
    assert sum(state.numRowsDroppedByWatermark for state in states) == 1


def test_restarts_restore_window_state_and_store_late_events(
    spark, root, topic, caplog
):
    caplog.set_level("INFO", "pulsemill")
    job = IngestJob(root)
    runs = (
        (DELIVERIES[:1], 3, expected_minute_averages()),
        (DELIVERIES[1:3], 6, expected_minute_averages(20.0)),
        (DELIVERIES[3:], 12, expected_minute_averages(20.0, 60.0, 50.0, 70.0)),
        ((), 12, expected_minute_averages(20.0, 60.0, 50.0, 70.0)),
    )
    for batches, expected_count, expected_metrics in runs:
        deliver(spark, topic, *batches)
        job.run(topic.stream(spark))
        assert job.read_events(spark).count() == expected_count
        assert_rows_equal(job.read_metrics(spark), expected_metrics)
    assert "raw_events]: batch 0 took 3 messages" in caplog.text


def test_rejected_messages_are_counted_when_quarantine_is_disabled(
    spark, root, topic, caplog
):
    caplog.set_level("INFO", "pulsemill")
    deeply_nested_payload = (
        payload()[:-1] + b', "extra": ' + b"[" * 2000 + b"]" * 2000 + b"}"
    )
    topic.deliver(messages(spark, [payload(), deeply_nested_payload, None]).coalesce(1))
    IngestJob(root).run(topic.stream(spark))
    assert "took 3 messages" in caplog.text and "; 2 rejects" in caplog.text


def test_batch_replay_and_orphan_files_do_not_create_duplicates(spark, root, topic):
    job = IngestJob(root, keep_rejects=True)
    topic.deliver(
        messages(
            spark, [payload(), payload(event_time=timestamp_at(999)), b"\xff"]
        ).coalesce(1)
    )
    job.run(topic.stream(spark))
    for sink in (job.events, job.metrics, job.quarantine):
        delete_last_commit(sink)
        for file in list(Path(sink.path).glob("*.parquet")):
            shutil.copy(file, file.with_name(f"leftover-{file.name}"))

    job.run(topic.stream(spark))

    assert job.read_events(spark).count() == 2
    assert_rows_equal(job.read_metrics(spark), expected_minute_averages(2.0))
    rejected_df = spark.read.parquet(job.quarantine.path)
    assert_rows_equal(rejected_df, [(0, 2, timestamp_at(2), "malformed", 1, b"\xff")])


def test_stopping_one_query_in_continuous_run_stops_the_other(spark, root, topic):
    deliver(spark, topic, DELIVERIES[0])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(IngestJob(root, TRIGGER_INTERVAL).run, topic.stream(spark))
        while count_queries_with_progress(spark) < 2 and not future.done():
            time.sleep(0.1)
        spark.streams.active[0].stop()
        future.result(timeout=60)
    assert not spark.streams.active
    assert IngestJob(root).read_events(spark).count() == 3


def test_query_failure_stops_other_query_and_propagates(spark, root, topic):
    deliver(spark, topic, DELIVERIES[0])
    job = IngestJob(root, TRIGGER_INTERVAL)
    stream_df = topic.stream(spark)
    failing_df = stream_df.select(
        raise_error(lit("made-up failure")).cast("int").alias("value")
    )
    query_starters = [
        partial(job.start_events, stream_df),
        partial(job.metrics.append, failing_df),
    ]
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_concurrently(query_starters, continuous=True)
    assert not spark.streams.active
