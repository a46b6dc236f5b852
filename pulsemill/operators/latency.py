"""Processing latency from broker arrival to sink commit.

Within a partition, the earliest commit time is a step function of the offset. The steps are
derived from the commit log alone, and each message is matched to the last step at or before its
offset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    call_function,
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from pulsemill.functions.times import MINUTE, period_start, seconds_between
from pulsemill.operators.offsets import filter_committed, offset_slices
from pulsemill.schema import POSITION_COLUMNS
from pulsemill.skew.lookup import Lookup
from pulsemill.skew.ordered import Running, with_preceding_aggregates
from pulsemill.workspace import materialize

_CONSUMER_KEYS = ("sink_name", "partition_id")


def processing_latency(messages: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Aggregate latency from arrival to earliest commit, per sink and arrival minute."""
    offset = col("message_offset")
    ranges = filter_committed(commit_log).filter(
        col("from_offset") < col("until_offset")
    )
    consumers = Lookup.of(ranges.select(*_CONSUMER_KEYS).distinct(), ["partition_id"])
    deliveries = consumers.attach(messages.select(*POSITION_COLUMNS, "broker_time"))
    steps = _commit_steps(ranges).withColumn("step", offset)
    # Step rows have a null broker_time, so they sort before a message at the same offset.
    with_commit_time = with_preceding_aggregates(
        deliveries.unionByName(steps, allowMissingColumns=True),
        _CONSUMER_KEYS,
        ["message_offset", "broker_time"],
        slices=offset_slices(offset),
        totals={
            "step": Running(F.max, col("step")),
            "committed_at": Running.at_greatest("step", col("committed_at")),
        },
    )
    latency = seconds_between(col("broker_time"), col("committed_at"))
    return (
        with_commit_time.filter(latency.isNotNull())
        .groupBy(
            "sink_name", period_start(col("broker_time"), MINUTE).alias("minute_start")
        )
        .agg(
            count("*").alias("messages"),
            avg(latency).alias("mean_seconds"),
            F.max(latency).alias("max_seconds"),
        )
    )


def _commit_steps(ranges: DataFrame) -> DataFrame:
    """Return the earliest commit time covering each range boundary, or null if uncovered."""
    boundaries = materialize(_range_boundaries(ranges))
    depth = col("depth")
    commit_time = when(depth == 1, timestamp_micros("stamp")).alias("committed_at")
    steps = boundaries.filter(depth <= 1).select(
        *_CONSUMER_KEYS, "message_offset", commit_time
    )
    overlaps = boundaries.filter(depth > 1).select(*_CONSUMER_KEYS, "message_offset")
    if overlaps.isEmpty():
        return steps
    return steps.unionByName(materialize(_earliest_commits(overlaps, ranges)))


def _range_boundaries(ranges: DataFrame) -> DataFrame:
    """Return each range boundary with ``depth``, the number of ranges covering that offset.

    ``stamp`` is a running XOR of commit times, applied at both the start and end of each range,
    so at a depth of one it equals the time of the only covering commit.
    """
    sign = col("sign")
    offset = when(sign > 0, col("from_offset")).otherwise(col("until_offset"))
    deltas = (
        ranges.withColumn("sign", explode(lit([1, -1])))
        .groupBy(*_CONSUMER_KEYS, offset.alias("message_offset"))
        .agg(
            F.sum(sign).alias("opened"),
            bit_xor(unix_micros("committed_at")).alias("flipped"),
        )
    )
    depth_delta = col("opened")
    xor_delta = col("flipped")
    preceding = with_preceding_aggregates(
        deltas,
        _CONSUMER_KEYS,
        ["message_offset"],
        slices=offset_slices(col("message_offset")),
        totals={
            "depth": Running(F.sum, depth_delta),
            "stamp": Running(bit_xor, xor_delta),
        },
    )
    depth = zeroifnull("depth")
    commit_xor = zeroifnull("stamp")
    return preceding.withColumns(
        {"depth": depth + depth_delta, "stamp": commit_xor.bitwiseXOR(xor_delta)}
    )


def _earliest_commits(offsets: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the earliest commit covering each offset, for any number of overlapping ranges.

    Each range is decomposed into the first and last aligned block of ``2**level`` offsets that it
    contains at each level. These blocks cover the range, so each offset needs only one block
    lookup per level.
    """
    max_length = ranges.agg(F.max(col("until_offset") - col("from_offset"))).first()[0]
    level = explode(sequence(lit(0), lit(max_length.bit_length() - 1)))

    def to_block(offset: Column) -> Column:
        return call_function("shiftright", offset, col("level"))

    first = to_block(col("from_offset") - 1) + 1
    last = to_block(col("until_offset")) - 1
    block_commits = (
        ranges.withColumn("level", level)
        .filter(first <= last)
        .withColumn("block", explode(array(first, last)))
        .groupBy(*_CONSUMER_KEYS, "level", "block")
        .agg(F.min("committed_at").alias("committed_at"))
    )
    probes = offsets.withColumn("level", level).withColumn(
        "block", to_block(col("message_offset"))
    )
    return (
        Lookup.of(block_commits, (*_CONSUMER_KEYS, "level", "block"))
        .attach(probes)
        .groupBy(*_CONSUMER_KEYS, "message_offset")
        .agg(F.min("committed_at").alias("committed_at"))
    )
