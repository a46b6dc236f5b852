"""Sinks that start streaming queries, each with its own output and checkpoint."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulsemill.session import default_settings, is_local
from pulsemill.sources.filesystem import Location
from pulsemill.sources.versioned import VersionedTable
from pulsemill.workspace import temporary_steps

# Processing-time trigger interval for continuously running jobs.
TRIGGER_INTERVAL = "20 seconds"
# An empty marker file named with this prefix and a query id records which query owns an output.
_OWNER_MARKER_PREFIX = "_stream-"

_STREAM_DEFAULTS = {
    # State grows with devices and event ids, so keep it off-heap and checkpoint it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used in progress reports and costs a read before each write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every event of a high-volume device is shuffled to the task that holds its sessions.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a local disk, Spark's default checkpoint file manager spawns a shell process for every rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


class CheckpointMismatchError(RuntimeError):
    """The output belongs to another checkpoint, so new batches reusing its ids would be skipped."""


@dataclass(frozen=True)
class Sink:
    """The output path, checkpoint location and trigger of one streaming query.

    Attributes:
        path: The output folder.
        checkpoint: The checkpoint folder. Must be the one the output was first written with.
        every: The trigger interval of a continuous run. None processes available data and stops.
    """

    path: str
    checkpoint: str
    every: str | None = None

    @classmethod
    def under(cls, root: str, name: str, every: str | None = None) -> "Sink":
        """Create a sink at ``root/name`` with its checkpoint in ``root/checkpoints/name``."""
        return cls(f"{root}/{name}", f"{root}/checkpoints/{name}", every)

    @property
    def is_continuous(self) -> bool:
        """Whether a query writing to this sink runs until it is stopped."""
        return self.every is not None

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StreamingQuery:
        """Append ``df`` exactly once to a Parquet folder that can be read with ``read_table``."""
        writer = df.writeStream.format("parquet").option("path", self.path)
        spark = df.sparkSession
        return self._as_owner(
            spark, lambda: self._start(spark, writer.partitionBy(*partition_by))
        )

    def update(
        self,
        table: VersionedTable,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``process_batch`` to write each batch's changes as the next version of ``table``.

        Versions start at 1, reserving 0 for the table's initial contents. Writes are idempotent:
        a committed batch that is replayed after a restart is not applied again.
        """

        def process_once(batch_df: DataFrame, batch_id: int) -> None:
            if table.holds(batch_id + 1):
                # Force evaluation, since Spark only commits state for a batch that is computed.
                batch_df.write.save(format="noop", mode="append")
            else:
                process_batch(batch_df, batch_id + 1)

        return self._as_owner(
            df.sparkSession, lambda: self.for_each_batch(df, process_once)
        )

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Run ``process_batch`` on each batch in update mode. A restart may replay a batch id."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_steps():
                process_batch(batch_df, batch_id)

        writer = df.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
        return self._start(df.sparkSession, writer)

    def _as_owner(
        self, spark: SparkSession, start_query: Callable[[], StreamingQuery]
    ) -> StreamingQuery:
        output = Location(spark, self.path)
        metadata = Location(spark, self.checkpoint) / "metadata"
        if owner_markers := output.names(_OWNER_MARKER_PREFIX):
            checkpoint_query_id = (
                json.loads(metadata.read_text())["id"] if metadata.exists() else None
            )
            if owner_markers != [f"{_OWNER_MARKER_PREFIX}{checkpoint_query_id}"]:
                raise CheckpointMismatchError(
                    f"{self.path} was not written under the checkpoint {self.checkpoint}."
                    " Restore its checkpoint, or continue in a new output."
                )
        query = start_query()
        (output / f"{_OWNER_MARKER_PREFIX}{query.id}").touch()
        return query

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        defaults = dict(_STREAM_DEFAULTS)
        if is_local(spark):
            # Each shuffle partition commits a state store, and local mode gains nothing from 200.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        if Location(spark, self.checkpoint).uri.startswith("file:"):
            defaults |= _LOCAL_DISK_DEFAULTS
        trigger_options = (
            {"processingTime": self.every}
            if self.is_continuous
            else {"availableNow": True}
        )
        # A query copies the session config on start, so the config can be restored immediately.
        with default_settings(spark, defaults):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger_options)
                .start()
            )
