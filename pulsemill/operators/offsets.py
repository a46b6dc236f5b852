"""Offset reconciliation between a topic and the commit logs of the sinks that consume it.

A commit log has one row per sink, batch and partition. Each row covers the offsets from
``from_offset`` (inclusive) to ``until_offset`` (exclusive), and counts only if ``committed_at`` is
set. Ranges may overlap, be empty or be far wider than the topic, so they are never exploded or
range-joined to messages. Instead, both are ordered by offset and scanned in bounded slices.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    shiftright,
    when,
)

from pulsemill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    collect_timestamp_literal,
    timestamp_literal,
    period_index,
    seconds_between,
)
from pulsemill.schema import POSITION_COLUMNS
from pulsemill.skew.ordered import Running, with_preceding_aggregates

EVENTS_SINK = "events"
METRICS_SINK = "metrics"

_WORD_BITS = 64


def filter_committed(commit_log: DataFrame) -> DataFrame:
    """Return the commit log rows whose batch was committed."""
    return commit_log.filter(col("committed_at").isNotNull())


def latest_offsets(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Return each partition's ``start_offset`` for a consumer that subscribes at ``as_of``."""
    prior_messages = messages.filter(col("broker_time") < timestamp_literal(as_of))
    return prior_messages.groupBy("partition_id").agg(
        (F.max("message_offset") + 1).alias("start_offset")
    )


def resume_offsets(commit_log: DataFrame, sink: str = EVENTS_SINK) -> DataFrame:
    """Return each partition's ``start_offset`` for resuming from a stopped sink's commits."""
    commits = filter_committed(commit_log).filter(col("sink_name") == sink)
    return commits.groupBy("partition_id").agg(
        F.max("until_offset").alias("start_offset")
    )


def filter_consumed_messages(
    messages: DataFrame, commit_log: DataFrame, sink: str
) -> DataFrame:
    """Return the messages in ranges committed by ``sink``, once each even if ranges overlap."""
    offset = col("message_offset")
    ranges = filter_committed(commit_log).filter(col("sink_name") == sink)
    range_starts = ranges.select(
        "partition_id", "from_offset", "until_offset", lit(False)
    )
    timeline = with_preceding_aggregates(
        messages.withColumn("is_message", lit(True)).unionByName(
            range_starts.toDF(*POSITION_COLUMNS, "reach", "is_message"),
            allowMissingColumns=True,
        ),
        ["partition_id"],
        ["message_offset", "is_message"],
        slices=offset_slices(offset),
        totals={"reach": Running(F.max, col("reach"))},
    )
    return timeline.filter(col("is_message") & (offset < col("reach"))).select(
        *messages.columns
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive messages of a partition."""
    offset = col("message_offset")
    prev_offset = col("previous")
    with_previous = with_preceding_aggregates(
        messages.select(*POSITION_COLUMNS, "broker_time"),
        ["partition_id"],
        ["message_offset"],
        slices=offset_slices(offset),
        totals={
            "previous": Running(F.max, offset),
            "time_before": Running.at_greatest("previous", col("broker_time")),
        },
    )
    return with_previous.filter(offset - prev_offset > 1).select(
        "partition_id",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_offsets"),
        "time_before",
        col("broker_time").alias("time_after"),
    )


def consumer_lag(messages: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Return the partition's end offset and the sink's lag at the time of each commit."""
    time = col("time")
    arrivals = messages.groupBy("partition_id", col("broker_time").alias("time")).agg(
        (F.max("message_offset") + 1).alias("end_offset"), lit(False).alias("is_commit")
    )
    commits = filter_committed(commit_log).withColumns(
        {"time": col("committed_at"), "is_commit": lit(True)}
    )
    timeline = with_preceding_aggregates(
        arrivals.unionByName(commits, allowMissingColumns=True),
        ["partition_id"],
        ["time", "is_commit"],
        slices=[period_index(time, DAY), period_index(time, MINUTE)],
        totals={"end_offset": Running(F.max, col("end_offset"))},
    )
    lag = greatest(col("end_offset") - col("until_offset"), lit(0)).alias("offset_lag")
    return timeline.filter("is_commit").select(
        "sink_name", "batch_id", "partition_id", "committed_at", "end_offset", lag
    )


def sink_stalls(
    messages: DataFrame,
    commit_log: DataFrame,
    stall_threshold: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return the gaps between a sink's commits that exceed ``stall_threshold``.

    ``backlog_offsets`` is the number of offsets committed when the sink resumed. An ongoing stall
    is measured up to the latest message, and its ``resumed_at`` and ``backlog_offsets`` are null.
    """
    resumed_at = col("resumed_at")
    offset_count = greatest(col("until_offset") - col("from_offset"), lit(0))
    commits = filter_committed(commit_log).groupBy(
        "sink_name", col("committed_at").alias("resumed_at")
    )
    commit_intervals = with_preceding_aggregates(
        commits.agg(F.sum(offset_count).alias("backlog_offsets")),
        ["sink_name"],
        ["resumed_at"],
        slices=[period_index(resumed_at, HOUR)],
        totals={"stalled_since": Running(F.max, resumed_at)},
    )
    open_intervals = (
        filter_committed(commit_log)
        .groupBy("sink_name")
        .agg(F.max("committed_at").alias("stalled_since"))
    )
    end_time = coalesce(
        resumed_at, collect_timestamp_literal(messages, F.max("broker_time"))
    )
    gap_seconds = seconds_between(col("stalled_since"), end_time)
    return (
        commit_intervals.unionByName(open_intervals, allowMissingColumns=True)
        .filter(gap_seconds > stall_threshold.total_seconds())
        .withColumn("stalled_seconds", gap_seconds)
        .select(
            "sink_name",
            "stalled_since",
            "resumed_at",
            "stalled_seconds",
            "backlog_offsets",
        )
    )


def sink_coverage(messages: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Count the messages per partition consumed by both ingest sinks, only one, or neither.

    Offsets are packed into 64-bit bitmap words before any shuffle.
    """
    sinks = (EVENTS_SINK, METRICS_SINK)
    offset = col("message_offset")
    word = col("word")
    message_bitmaps = messages.groupBy(
        "partition_id", _word_start_offset(offset).alias("word")
    ).agg(bit_or(_shift_left(1, offset - _word_start_offset(offset))).alias("held"))

    # A range sets bits only in its first word. Later words use the running max of until_offset.
    range_mask = _bitmask_below(col("until_offset")).bitwiseAND(
        bitwise_not(_bitmask_below(col("from_offset")))
    )
    ranges = filter_committed(commit_log).withColumn(
        "word", _word_start_offset(col("from_offset"))
    )
    range_bitmaps = ranges.groupBy("partition_id", "word").agg(
        *(bit_or(_when_sink(sink, range_mask)).alias(sink) for sink in sinks),
        *(
            F.max(_when_sink(sink, col("until_offset"))).alias(f"{sink}_reach")
            for sink in sinks
        ),
    )
    bitmaps = with_preceding_aggregates(
        message_bitmaps.join(range_bitmaps, ["partition_id", "word"], "full").fillna(
            0, ["held", *sinks]
        ),
        ["partition_id"],
        ["word"],
        slices=[shiftright(word, 22)],
        totals={
            f"{sink}_reach": Running(F.max, col(f"{sink}_reach")) for sink in sinks
        },
    )

    events_mask, metrics_mask = (
        col(sink).bitwiseOR(_bitmask_below(col(f"{sink}_reach"))) for sink in sinks
    )

    def count_messages(in_events: Column, in_metrics: Column) -> Column:
        return F.sum(
            bit_count(col("held").bitwiseAND(in_events).bitwiseAND(in_metrics))
        )

    return (
        bitmaps.filter(col("held") != 0)
        .groupBy("partition_id")
        .agg(
            count_messages(events_mask, metrics_mask).alias("in_both"),
            count_messages(events_mask, bitwise_not(metrics_mask)).alias("events_only"),
            count_messages(bitwise_not(events_mask), metrics_mask).alias(
                "metrics_only"
            ),
            count_messages(bitwise_not(events_mask), bitwise_not(metrics_mask)).alias(
                "in_neither"
            ),
        )
    )


def offset_slices(offset: Column) -> list[Column]:
    """Return two-level slice keys: 4,096 offsets per slice and 65,536 slices per outer slice."""
    return [shiftright(offset, 28), shiftright(offset, 12)]


def _when_sink(sink: str, column: Column) -> Column:
    return when(col("sink_name") == sink, column)


def _word_start_offset(offset: Column) -> Column:
    """Return the first offset of the bitmap word that contains ``offset``."""
    return offset - pmod(offset, lit(_WORD_BITS))


def _bitmask_below(offset: Column) -> Column:
    """Return a bitmask of the offsets below ``offset`` in the row's ``word``, or 0 for null."""
    num_bits = offset - col("word")
    return (
        when(num_bits >= _WORD_BITS, -1)
        .when(num_bits > 0, bitwise_not(_shift_left(-1, num_bits)))
        .otherwise(0)
    )


def _shift_left(value: int, num_bits: Column) -> Column:
    return call_function("shiftleft", lit(value).cast("long"), num_bits.cast("int"))
