"""Input tables for the built-in queries, each stored as ``<name>.parquet`` in one directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulsemill.sources.object_store import ObjectStore
from pulsemill.sources.tables import read_metrics, read_table
from pulsemill.sources.topics import FolderTopic
from pulsemill.workspace import new_folder_path


def path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def topic(data_dir: str) -> FolderTopic:
    """Return the archived topic for streaming or batch reads."""
    return FolderTopic(path(data_dir, "topic_messages"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages from the archived topic."""
    return topic(data_dir).read(spark)


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the partition, offset and arrival time of every message in the archived topic."""
    return topic(data_dir).positions(spark)


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table."""
    return read_table(spark, path(data_dir, "stored_events"))


def exported_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export, which has the six payload fields but no ``event_time``."""
    return read_table(spark, path(data_dir, "exported_events"))


def window_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published window metrics."""
    return read_metrics(spark, path(data_dir, "window_history"))


def sink_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the commit log of a previous ingest run over the topic."""
    return read_table(spark, path(data_dir, "sink_batches"))


def new_store_folder(spark: SparkSession) -> str:
    """Return a unique path on the object store set in the environment, or else in the workspace."""
    if store := ObjectStore.from_environment():
        return f"{store.connect(spark)}/copies/{uuid.uuid4().hex}"
    return new_folder_path(spark, "copy")
