"""Message topics: a Kafka topic, or a Parquet directory that archives or emulates one.

Both return rows with ``MESSAGE_SCHEMA`` and accept rows with a binary ``value``, so every job runs
unchanged on either.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from pulsemill.functions.times import timestamp_literal
from pulsemill.schema import ARRIVAL_COLUMNS, MESSAGE_SCHEMA
from pulsemill.skew.lookup import Lookup
from pulsemill.sources.filesystem import Location

# The local development broker address, and the topic that devices publish to.
DEFAULT_SERVERS = "localhost:29092"
DEFAULT_TOPIC = "iot-events"

# Producer settings for at-least-once delivery without duplicates from the client's own retries.
_PRODUCER_OPTIONS = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.linger.ms": "10",
}
_EARLIEST_OFFSET = -2
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    Attributes:
        servers: The bootstrap servers.
        name: The topic name.
        starting: Starting offsets when there is no checkpoint: ``latest``, ``earliest`` or JSON.
        messages_per_batch: The maximum number of messages per micro-batch.
        partitions: The topic's partition count, if known. Allows :meth:`starting_at` to seek.
        options: Additional connector options, such as authentication settings.
        start_offsets: Set by :meth:`starting_at`.
    """

    connector: ClassVar[str] = "kafka"

    servers: str = DEFAULT_SERVERS
    name: str = DEFAULT_TOPIC
    starting: str = "latest"
    messages_per_batch: int | None = None
    partitions: int = 0
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    start_offsets: Lookup | None = None

    def starting_at(self, offsets_df: DataFrame) -> "KafkaTopic":
        """Return a copy that starts each ``partition_id`` at its ``start_offset``.

        Unlisted partitions start at their earliest offset. The connector can seek only if every
        partition is specified, so without a known partition count, all partitions are read from
        the beginning and earlier messages are filtered out.
        """
        if not self.partitions:
            return replace(
                self,
                starting="earliest",
                start_offsets=_build_start_offset_lookup(offsets_df),
            )
        # The connector takes starting offsets as an option, with one entry per topic partition.
        known_offsets = dict(
            offsets_df.select("partition_id", "start_offset").collect()
        )
        if not known_offsets:
            return replace(self, starting="earliest")
        partition_ids = range(max(self.partitions, max(known_offsets) + 1))
        offsets_by_partition = {
            str(partition_id): known_offsets.get(partition_id, _EARLIEST_OFFSET)
            for partition_id in partition_ids
        }
        return replace(self, starting=json.dumps({self.name: offsets_by_partition}))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages. A restarted query resumes from its checkpoint, ignoring ``starting``."""
        options = {"startingOffsets": self.starting, **self._reading_options(spark)}
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return self._messages(
            spark.readStream.format(self.connector).options(**options).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the brokers as a batch."""
        options = self._reading_options(spark)
        return self._messages(
            spark.read.format(self.connector).options(**options).load()
        )

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish each ``value`` without a key. Blocks until all are acknowledged, or raises."""
        options = self._options(topic=self.name, **_PRODUCER_OPTIONS)
        payloads_df.select("value").write.save(
            format=self.connector, mode="append", **options
        )

    def _reading_options(self, spark: SparkSession) -> dict[str, str]:
        # minPartitions splits a hot Kafka partition across multiple tasks.
        parallelism = spark.sparkContext.defaultParallelism
        return self._options(subscribe=self.name, minPartitions=str(parallelism))

    def _options(self, **extra_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **extra_options,
            **self.options,
        }

    def _messages(self, records_df: DataFrame) -> DataFrame:
        messages_df = records_df.select(
            col("partition").cast("long").alias("partition_id"),
            col("offset").alias("message_offset"),
            col("timestamp").alias("broker_time"),
            "value",
        )
        return _filter_from_start_offsets(messages_df, self.start_offsets)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or directory. A stream processes each file once.

    Attributes:
        path: The file or directory path.
        files_per_batch: The maximum number of files per micro-batch.
        start_offsets: Set by :meth:`starting_at`.
    """

    path: str
    files_per_batch: int | None = None
    start_offsets: Lookup | None = None

    def starting_at(self, offsets_df: DataFrame) -> "FolderTopic":
        """Return a copy that starts each ``partition_id`` at its ``start_offset``.

        Unlisted partitions start at their earliest offset.
        """
        return replace(self, start_offsets=_build_start_offset_lookup(offsets_df))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages. A restarted query skips the files recorded in its checkpoint."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        location = Location(spark, self.path)
        # The file source accepts only directories and globs, so pass a single file as a glob.
        parent, _, name = location.uri.rpartition("/")
        source = f"{parent}/{{{name}}}" if location.is_file() else self.path
        return _filter_from_start_offsets(reader.parquet(source), self.start_offsets)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a batch."""
        return _filter_from_start_offsets(
            spark.read.schema(MESSAGE_SCHEMA).parquet(self.path), self.start_offsets
        )

    def positions(self, spark: SparkSession) -> DataFrame:
        """Return each message's partition, offset and arrival time, without reading payloads."""
        return self.read(spark).select(*ARRIVAL_COLUMNS)

    def publish(self, payloads_df: DataFrame) -> None:
        """Append each ``value`` at a new offset. Concurrent publishers are not supported."""
        spark = payloads_df.sparkSession
        next_offset = 0
        if Location(spark, self.path).names():
            next_offset = (
                self.positions(spark).agg(F.max("message_offset") + 1).first()[0] or 0
            )
        partition_row_index = monotonically_increasing_id() % _ROWS_PER_TASK
        self.deliver(
            payloads_df.select(
                spark_partition_id().cast("long").alias("partition_id"),
                (partition_row_index + next_offset).alias("message_offset"),
                current_timestamp().alias("broker_time"),
                "value",
            )
        )

    def deliver(self, messages_df: DataFrame) -> None:
        """Append messages with their existing partitions and offsets, e.g. to archive or replay."""
        messages_df.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(
            self.path
        )


Topic = KafkaTopic | FolderTopic


def _build_start_offset_lookup(offsets_df: DataFrame) -> Lookup:
    return Lookup(offsets_df.select("partition_id", "start_offset"), ["partition_id"])


def _filter_from_start_offsets(
    messages_df: DataFrame, start_offsets: Lookup | None
) -> DataFrame:
    if start_offsets is None:
        return messages_df
    start_offset = col("start_offset")
    is_pending = start_offset.isNull() | (col("message_offset") >= start_offset)
    return (
        start_offsets.attach(messages_df, "left")
        .filter(is_pending)
        .drop("start_offset")
    )


def replay_messages(
    messages_df: DataFrame, path: str, cutoffs: Sequence[datetime]
) -> Iterator[FolderTopic]:
    """Replay archived messages into a new directory in arrival order.

    Yields the topic as of each timestamp in ``cutoffs``, and again once all messages are written.
    """
    topic = FolderTopic(path)
    for cutoff in sorted(cutoffs):
        is_before_cutoff = col("broker_time") < timestamp_literal(cutoff)
        topic.deliver(messages_df.filter(is_before_cutoff))
        yield topic
        messages_df = messages_df.filter(~is_before_cutoff)
    topic.deliver(messages_df)
    yield topic
