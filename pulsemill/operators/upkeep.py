"""Event table maintenance: deduplication, backfill, timestamp repair, retention and checksums."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide

from pulsemill.functions.measures import finite_or_null
from pulsemill.functions.rows import fingerprint, evaluate_once
from pulsemill.functions.times import (
    HOUR,
    calendar_day,
    timestamp_literal,
    parse_event_time,
    period_start,
)
from pulsemill.operators.events import valid_events, with_event_time
from pulsemill.schema import EVENT_COLUMNS, PAYLOAD_FIELDS
from pulsemill.skew.lookup import Lookup

# Sort key for the versions of an event. The version that sorts highest is the latest.
_RECENCY_COLUMNS = (
    "event_time",
    "event_duration",
    "value",
    "device_id",
    "device_type",
    "event_timestamp",
)


def deduplicate(events: DataFrame) -> DataFrame:
    """Return the latest record for each event id. Rows with a null id are all retained."""
    has_id = col("event_id").isNotNull()
    version = struct(
        *_RECENCY_COLUMNS,
        *(name for name in events.columns if name not in EVENT_COLUMNS)
    )
    # Partial aggregation reduces a hot key to one row per task before the shuffle.
    latest = (
        events.filter(has_id).groupBy("event_id").agg(F.max(version).alias("latest"))
    )
    return events.filter(~has_id).unionByName(latest.select("event_id", "latest.*"))


def missing_events(export: DataFrame, events: DataFrame) -> DataFrame:
    """Return the distinct valid rows of a six-column export whose id is not in the event table."""
    rows_with_id = export.select(*PAYLOAD_FIELDS).filter(col("event_id").isNotNull())
    exported_ids = Lookup.of(rows_with_id.select("event_id").distinct(), ["event_id"])
    unmatched = exported_ids.found_in(events).exclude(rows_with_id)
    return valid_events(with_event_time(unmatched)).distinct()


def repair_times(events: DataFrame) -> DataFrame:
    """Reparse ``event_time`` from ``event_timestamp``, keeping the old value if parsing fails."""
    parsed_time = parse_event_time(col("event_timestamp"))
    return events.withColumn("event_time", coalesce(parsed_time, "event_time"))


def time_repairs(events: DataFrame) -> DataFrame:
    """Return an audit record for each row that :func:`repair_times` changes."""
    old_time = col("old_time")
    new_time = col("new_time")
    comparison = events.select(
        "event_id",
        "device_id",
        "event_timestamp",
        col("event_time").alias("old_time"),
        evaluate_once(parse_event_time(col("event_timestamp"))).alias("new_time"),
    )
    changed = comparison.filter(new_time.isNotNull() & ~old_time.eqNullSafe(new_time))
    return changed.withColumn(
        "day_changed", ~calendar_day(old_time).eqNullSafe(calendar_day(new_time))
    )


def is_expired(cutoff: datetime) -> Column:
    """Return a predicate for events before ``cutoff``. Events with a null time never expire."""
    return col("event_time").isNotNull() & (
        col("event_time") < timestamp_literal(cutoff)
    )


def hourly_summaries(events: DataFrame) -> DataFrame:
    """Compute the row count and the count and sum of finite values per hour and device type.

    Sums are used instead of means so that summaries can be merged.
    """
    value = finite_or_null(col("value"))
    hour = period_start(col("event_time"), HOUR).alias("hour_start")
    return events.groupBy(hour, "device_type").agg(
        count("*").alias("event_rows"),
        count(value).alias("value_rows"),
        F.sum(value).alias("value_sum"),
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries from different runs by hour and device type."""
    totals = (
        F.sum(name).alias(name) for name in ("event_rows", "value_rows", "value_sum")
    )
    return summaries.groupBy("hour_start", "device_type").agg(*totals)


def hourly_view(summaries: DataFrame, retained_events: DataFrame) -> DataFrame:
    """Return hourly counts and means over the full history, labelled by storage tier."""
    tiers = summaries.withColumn("tier", lit("summary")).unionByName(
        hourly_summaries(retained_events).withColumn("tier", lit("detail"))
    )
    mean = try_divide("value_sum", "value_rows").alias("avg_value")
    return tiers.select(
        "hour_start", "device_type", "tier", "event_rows", "value_rows", mean
    )


def with_checksum(
    df: DataFrame, columns: Sequence[str], checksum: Observation
) -> DataFrame:
    """Attach ``checksum`` to ``df`` to record its row count and hash sum on the first action."""
    return df.observe(
        checksum, count("*").alias("rows"), F.sum(_row_hash(columns)).alias("hashes")
    )


def checksums_match(
    source: DataFrame,
    target: DataFrame,
    checksums: tuple[Observation, Observation] | None = None,
) -> bool:
    """Check whether ``source`` and ``target`` have the same row count and sum of row hashes.

    Neither is rescanned if the ``checksums`` from completed scans of both are equal. A mismatch
    between those observations is inconclusive, because a re-executed task counts its rows twice.
    """
    if checksums and checksums[0].get == checksums[1].get:
        return True

    def compute_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        row_hash = _row_hash(source.columns)
        return df.select(lit(sign).alias("sign"), (row_hash * sign).alias("hash"))

    differences = (
        compute_signed_hashes(source, 1)
        .union(compute_signed_hashes(target, -1))
        .agg(F.sum("sign"), F.sum("hash"))
    )
    return not any(differences.first())


def _row_hash(columns: Sequence[str]) -> Column:
    return fingerprint(columns).cast("decimal(19, 0)")
