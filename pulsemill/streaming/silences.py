"""Streaming detection of device silences (periods of inactivity)."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from pulsemill.functions.times import collect_timestamp_literal, seconds_between
from pulsemill.operators.devices import (
    INACTIVITY_GAP,
    build_activity_spans,
    merge_spans,
)
from pulsemill.operators.events import parse_event_json
from pulsemill.skew.lookup import Lookup
from pulsemill.sources.versioned import VersionedTable, merge_latest_by_key
from pulsemill.streaming.sinks import Sink
from pulsemill.workspace import materialize

_ENDED_SILENCE_KEY = ("device_id", "heard_again")


@dataclass(frozen=True)
class SilenceMonitor:
    """Tracks ongoing device silences and closes each one when the device sends another message.

    Each row is an activity span and the silence that follows it. One table holds each device's
    latest span, the other the ended silences. A batch writes rows only for the devices it contains,
    and reads only the ended silences that its earliest message could still shorten.

    The current time is the latest arrival time of any message, never the wall clock. Spark's state
    timeouts would require a watermark, which would drop messages from a lagging partition.
    """

    silence: timedelta = INACTIVITY_GAP

    def start(self, messages: DataFrame, sink: Sink) -> StreamingQuery:
        """Start or resume the monitoring query."""
        ongoing_table, ended_table = _get_silence_tables(messages.sparkSession, sink)

        def process_batch(batch_df: DataFrame, version: int) -> None:
            spans = materialize(build_activity_spans(batch_df, self.silence))
            affected_silences = None
            if ongoing_table.version() is not None:
                batch_devices = Lookup.of(
                    spans.select("device_id").distinct(), ["device_id"]
                )
                may_overlap = col("heard_again") > collect_timestamp_literal(
                    spans, F.min("heard_from")
                )
                affected_silences = batch_devices.keep(
                    _get_committed_silences(ended_table, ongoing_table).filter(
                        may_overlap
                    )
                )
                existing_spans = batch_devices.keep(ongoing_table.read()).unionByName(
                    affected_silences
                )
                spans = spans.union(existing_spans.select(*spans.columns))
            merged = materialize(merge_spans(spans, self.silence))
            ended_table.upsert(
                _with_tombstones(
                    affected_silences, merged.dropna(subset=list(_ENDED_SILENCE_KEY))
                ),
                version,
            )
            ongoing_table.upsert(merged.filter(col("heard_again").isNull()), version)

        # Keep messages with a null device_id, since they also advance the current time.
        activity = parse_event_json(messages).select("event.device_id", "broker_time")
        return sink.update(ongoing_table, activity, process_batch)

    def read(self, spark: SparkSession, sink: Sink) -> DataFrame:
        """Read the silences detected so far; ``heard_again`` is null for ongoing ones."""
        ongoing_table, ended_table = _get_silence_tables(spark, sink)
        spans = ongoing_table.read().unionByName(
            _get_committed_silences(ended_table, ongoing_table)
        )
        end_time = coalesce(
            "heard_again",
            collect_timestamp_literal(ongoing_table.read(), F.max("silent_since")),
        )
        spans = spans.withColumn(
            "silent_seconds", seconds_between(col("silent_since"), end_time)
        )
        exceeds_threshold = col("silent_seconds") > self.silence.total_seconds()
        return spans.filter(col("device_id").isNotNull() & exceeds_threshold).drop(
            "heard_from"
        )


def _get_silence_tables(
    spark: SparkSession, sink: Sink
) -> tuple[VersionedTable, VersionedTable]:
    return (
        VersionedTable(
            spark, f"{sink.path}/lasting", merge_latest_by_key(["device_id"])
        ),
        VersionedTable(
            spark,
            f"{sink.path}/ended",
            merge_latest_by_key(_ENDED_SILENCE_KEY),
            order=["heard_again"],
        ),
    )


def _with_tombstones(previous: DataFrame | None, silences: DataFrame) -> DataFrame:
    """Add a tombstone row for each key in ``previous`` that is missing from ``silences``."""
    if previous is None:
        return silences
    return silences.join(
        previous.select(*_ENDED_SILENCE_KEY), list(_ENDED_SILENCE_KEY), "full"
    ).select(*silences.columns)


def _get_committed_silences(
    ended_table: VersionedTable, ongoing_table: VersionedTable
) -> DataFrame:
    """Return ended silences as of the last batch that was also committed to ``ongoing_table``."""
    return ended_table.read(as_of=ongoing_table.version()).filter(
        col("silent_since").isNotNull()
    )
