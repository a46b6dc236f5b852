"""Streaming upserts into the events table, keyed by event id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from pulsemill.operators.events import clean_messages
from pulsemill.schema import ARRIVAL_COLUMNS, EVENT_COLUMNS
from pulsemill.skew.lookup import Lookup
from pulsemill.sources.versioned import VersionedTable, keep_all
from pulsemill.streaming.sinks import Sink

_MERGE_KEY = ("event_id",)


def start_event_upserts(
    messages: DataFrame, history: DataFrame, sink: Sink
) -> StreamingQuery:
    """Upsert events into a table initialized from ``history``, keeping the latest arrival per id.

    The history is stored once and never rewritten. Each batch writes only its own events, and
    compaction merges only streamed rows. Compaction also flags the rows that replace stored ones,
    so later reads do not have to look up their ids in the history again.
    """
    spark = messages.sparkSession
    _get_stored_table(spark, sink).replace(history.select(*EVENT_COLUMNS), version=0)
    target_table = get_target_table(spark, sink)
    return sink.update(target_table, clean_messages(messages), target_table.upsert)


def read_upserted_events(spark: SparkSession, sink: Sink) -> DataFrame:
    """Read the current events, each with its ``origin``: stored, updated or inserted."""
    stored = _get_stored_table(spark, sink).read().withColumn("origin", lit("stored"))
    target_table = get_target_table(spark, sink)
    if target_table.version() is None:
        return stored
    table, changes = target_table.parts()
    # Few incoming events replay a stored id, so the anti-join rarely shuffles the stored rows.
    replaced_ids = _find_replaced_ids(stored, table, changes)
    streamed = table if changes is None else _merge_by_id(replaced_ids, table, changes)
    return replaced_ids.exclude(stored).unionByName(streamed.select(*stored.columns))


def get_target_table(spark: SparkSession, sink: Sink) -> VersionedTable:
    """Return the table of streamed rows for ``sink``, e.g. to compact it."""
    stored_table = _get_stored_table(spark, sink)

    def merge(table: DataFrame | None, changes: DataFrame) -> DataFrame:
        return _merge_by_id(
            _find_replayed_ids(stored_table.read(), changes), table, changes
        )

    return VersionedTable(spark, f"{sink.path}/streamed", merge)


def _get_stored_table(spark: SparkSession, sink: Sink) -> VersionedTable:
    return VersionedTable(spark, f"{sink.path}/stored")


def _find_replaced_ids(
    stored: DataFrame, table: DataFrame | None, changes: DataFrame | None
) -> Lookup:
    """Return the stored ids that compaction flagged as updated or that were replayed since."""
    if table is None:
        return _find_replayed_ids(stored, changes)
    replaced_ids = table.filter(col("origin") == "updated").select(*_MERGE_KEY)
    if changes is not None:
        replaced_ids = replaced_ids.union(
            _find_replayed_ids(stored, changes).table
        ).distinct()
    return Lookup.of(replaced_ids, _MERGE_KEY)


def _find_replayed_ids(stored: DataFrame, changes: DataFrame) -> Lookup:
    """Return the stored ids that also appear in ``changes``."""
    incoming_ids = Lookup(changes.select(*_MERGE_KEY).dropna(), _MERGE_KEY)
    if incoming_ids.is_broadcast:
        # Deduplicate to keep the broadcast small. The shuffle path already drops duplicates.
        incoming_ids = Lookup.of(incoming_ids.table.distinct(), _MERGE_KEY)
    return incoming_ids.found_in(stored.select(*_MERGE_KEY).dropna())


def _merge_by_id(
    replayed_ids: Lookup, table: DataFrame | None, changes: DataFrame
) -> DataFrame:
    """Keep the latest arrival per event id, passing through rows with a null id.

    Rows retain their arrival columns, so the result does not depend on how messages were batched.
    """
    has_id = col("event_id").isNotNull()
    streamed = keep_all(table, changes.withColumn("origin", lit("inserted")))
    update_markers = replayed_ids.table.withColumn("origin", lit("updated"))
    record = struct(
        *ARRIVAL_COLUMNS, *(name for name in EVENT_COLUMNS if name != "event_id")
    )
    is_update = bool_or(col("origin") == "updated")
    latest_records = (
        streamed.filter(has_id)
        .unionByName(update_markers, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            F.max(record).alias("last"),
            when(is_update, "updated").otherwise("inserted").alias("origin"),
        )
        .select("event_id", "last.*", "origin")
    )
    return latest_records.unionByName(streamed.filter(~has_id))
