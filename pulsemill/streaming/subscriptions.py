"""Topic subscriptions that start from explicit offsets and track message positions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulsemill.operators.events import clean_messages
from pulsemill.operators.offsets import EVENTS_SINK, resume_offsets
from pulsemill.sources.topics import Topic
from pulsemill.sources.versioned import VersionedTable
from pulsemill.streaming.sinks import Sink


def stream_from(topic: Topic, offsets: DataFrame, sink: Sink) -> DataFrame:
    """Stream the topic from each partition's ``start_offset``, for a query writing to ``sink``.

    The offsets are saved with the checkpoint on the first start and never recomputed, so a
    restart resumes where the query stopped even if ``offsets`` has since changed.
    """
    spark = offsets.sparkSession
    offsets_table = VersionedTable(spark, f"{sink.checkpoint}/start_offsets")
    offsets_table.replace(offsets, version=0)
    return topic.starting_at(offsets_table.read()).stream(spark)


def start_takeover(
    topic: Topic, commit_log: DataFrame, sink: Sink, stopped_sink: str = EVENTS_SINK
) -> StreamingQuery:
    """Append the clean events that a stopped run had not committed, with their topic positions."""
    pending = stream_from(topic, resume_offsets(commit_log, stopped_sink), sink)
    return sink.append(clean_messages(pending).drop("broker_time"))
