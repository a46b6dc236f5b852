"""Tests for publishing to and reading from topics, and for synthetic event generation."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark import cloudpickle

from pulsemill.jobs.publish import DeliveryError, check_delivery, publish_events
from pulsemill.operators.events import clean_events
from pulsemill.operators.traffic import reconcile_delivery
from pulsemill.plans import tables
from pulsemill.plans.streams import queries
from pulsemill.schema import PAYLOAD_FIELDS, POSITION_COLUMNS
from pulsemill.sources.checkpoints import read_commit_log
from pulsemill.sources.synthetic import Fleet
from pulsemill.sources.topics import FolderTopic, KafkaTopic
from pulsemill.streaming.running import await_query
from pulsemill.streaming.sinks import Sink
from tests import stand_in_broker
from tests.builders import (
    timestamp_at,
    event,
    events,
    events_with_durations,
    messages,
    table,
)
from tests.comparison import assert_rows_equal, collect_records, collect_rows


class FakeTopic(KafkaTopic):
    connector = stand_in_broker.FakeBroker.name()


@pytest.fixture(scope="module")
def broker(spark):
    cloudpickle.register_pickle_by_value(stand_in_broker)
    spark.dataSource.register(stand_in_broker.FakeBroker)


def test_events_round_trip_through_kafka_adapter_with_idempotent_producer(
    spark, root, broker
):
    sent_df = events(spark, events_with_durations([1.0, 2.0, -1.0]))
    topic = FakeTopic(root, "readings", starting="earliest", messages_per_batch=10)
    assert_rows_equal(check_delivery(sent_df, topic, root), [("probe", 2, 2, 0, 0)])
    assert_rows_equal(
        clean_events(topic.read(spark)).select("event_id"), [("e0",), ("e1",)]
    )

    assert json.loads(Path(root, "producer.json").read_text()) == {
        "kafka.bootstrap.servers": root,
        "topic": "readings",
        "kafka.enable.idempotence": "true",
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.linger.ms": "10",
        "columns": ["value"],
    }
    expected_options = {
        "subscribe": "readings",
        "startingoffsets": "earliest",
        "maxoffsetspertrigger": "10",
    }
    assert (
        json.loads(Path(root, "subscriber.json").read_text()).items()
        >= expected_options.items()
    )


def test_interrupted_publish_is_retried_without_data_loss(spark, root, broker):
    sent_df = events(spark, events_with_durations([1.0] * 10)).coalesce(1)
    topic = FakeTopic(root, starting="earliest", options={"disconnect.once.after": "4"})
    assert_rows_equal(check_delivery(sent_df, topic, root), [("probe", 10, 14, 0, 4)])


def test_kafka_takeover_does_not_require_partition_count(spark, root, broker):
    topic = FakeTopic(root)
    publish_events(events(spark, events_with_durations([1.0] * 3)), topic)
    for partition, expected in ((0, [2]), (1, [0, 1, 2])):
        offsets_df = table(
            spark, "partition_id long, start_offset long", [(partition, 2)]
        )
        sink = Sink.under(root, f"from{partition}")
        await_query(sink.append(topic.starting_at(offsets_df).stream(spark)))
        assert_rows_equal(
            FolderTopic(sink.path).read(spark).select("message_offset"), zip(expected)
        )


def test_delivery_error_does_not_leak_connector_options(spark, root, broker):
    # The password is a dummy test value.
    topic = FakeTopic(
        f"{root}/unreachable", options={"kafka.ssl.key.password": "made-up"}
    )
    with pytest.raises(DeliveryError) as exc_info:
        publish_events(events(spark, [event()]), topic)
    assert "unreachable" in str(exc_info.value) and "made-up" not in str(exc_info.value)


def test_kafka_starting_offsets_default_to_latest_unless_specified(spark):
    offsets_df = table(spark, "partition_id long, start_offset long", [(1, 40)])
    topic = KafkaTopic(name="readings", partitions=3)
    assert topic.starting == "latest"
    starting_offsets = json.loads(topic.starting_at(offsets_df).starting)
    assert starting_offsets == {"readings": {"0": -2, "1": 40, "2": -2}}
    assert topic.starting_at(offsets_df.limit(0)).starting == "earliest"


def test_reads_commit_log_from_kafka_checkpoint(spark, tmp_path):
    # Build a fake checkpoint in the layout that Spark's Kafka source writes.
    files = {
        "sources/0/0": '\0v1\n{"readings":{"0":5}}',
        "offsets/0": 'v1\n{"batchWatermarkMs":0}\n{"readings":{"0":9}}',
        "offsets/1": 'v1\n{"batchWatermarkMs":0}\n{"readings":{"1":3,"0":12}}',
        "commits/0": 'v1\n{"nextBatchWatermarkMs":0}',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    commit_log = collect_rows(read_commit_log(spark, {"events": str(tmp_path)}))
    assert_rows_equal(
        [(*row[1:5], row[5] is not None) for row in commit_log if row[0] == "events"],
        [(0, 0, 5, 9, True), (1, 0, 9, 12, False), (1, 1, 0, 3, False)],
    )


def test_publish_events(spark, any_dir):
    expected = []
    for row in collect_records(tables.stored_events(spark, any_dir)):
        event_time = row.pop("event_time")
        row["event_timestamp"] = (
            event_time and f"{event_time.isoformat(timespec='microseconds')}+00:00"
        )
        expected.append(tuple(row.values()))
    published = collect_rows(queries.publish_events(spark, any_dir))
    assert_rows_equal([row[:-1] for row in published], expected)

    decoded = [json.loads(row[-1]) for row in published]
    assert {tuple(fields) for fields in decoded} == {PAYLOAD_FIELDS}
    values = [tuple(fields.values()) for fields in decoded]
    assert_rows_equal(
        [(*row[:4], *(n and float(n) for n in row[4:])) for row in values], expected
    )


def test_folder_topic_assigns_unique_partition_offset_to_each_message(spark, root):
    topic = FolderTopic(root)
    for _ in range(2):
        publish_events(events(spark, [event()] * 7), topic)
    assert topic.read(spark).select(*POSITION_COLUMNS).distinct().count() == 14


def test_archive_is_streamed_in_batches_of_bounded_size(spark, root):
    archive = FolderTopic(f"{root}/archive", files_per_batch=2)
    for first_offset in range(0, 15, 3):
        archive.deliver(messages(spark, [b"x"] * 3, first_offset).coalesce(1))
    query = Sink.under(root, "copy").append(archive.stream(spark))
    await_query(query)
    assert [progress.numInputRows for progress in query.recentProgress] == [6, 6, 3]


def test_reconciliation_distinguishes_missing_events_from_duplicates(spark):
    first, second, third = events_with_durations([1.0, 1.0, 1.0])
    sent_df = events(spark, [first, second, third])
    received_df = events(spark, [first, first, second])
    assert_rows_equal(reconcile_delivery(sent_df, received_df), [("probe", 3, 3, 1, 1)])


def test_synthetic_events_cover_all_devices_and_are_deterministic_per_seed(spark):
    rows = collect_rows(Fleet().table(spark, 3000, timestamp_at()))
    event_ids, device_ids, device_types, timestamps, durations, values, event_times = (
        zip(*rows)
    )
    assert len(set(event_ids)) == 3000 and {
        uuid.UUID(event_id).version for event_id in event_ids
    } == {4}
    assert set(device_ids) == {f"dev-{number:03d}" for number in range(1, 51)}
    assert (
        set(device_types) == set(Fleet.device_types)
        and len(set(zip(device_ids, device_types))) == 150
    )
    assert 10 <= min(durations) < 12 and 498 < max(durations) <= 500
    assert 0 <= min(values) < 1 and 99 < max(values) <= 100
    assert all((round(a, 3), round(b, 2)) == (a, b) for a, b in zip(durations, values))
    assert (event_times[1], timestamps[1]) == (
        timestamp_at(0.2),
        "2024-01-01T00:00:00.200000+00:00",
    )
    assert collect_rows(Fleet().table(spark, 3000, timestamp_at())) == rows
    assert collect_rows(Fleet(seed=1).table(spark, 3000, timestamp_at())) != rows
