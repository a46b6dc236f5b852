"""Keeping the report's daily statistics and its volume gate current while events arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from pulsemill.functions.times import day_start
from pulsemill.operators.events import (
    clean_events,
    collect_epoch_days,
    filter_by_epoch_days,
)
from pulsemill.operators.report import (
    DEFAULT_RULES,
    ReportRules,
    daily_moments,
    finite_report_input,
)
from pulsemill.schema import DAY_AND_TYPE
from pulsemill.skew.lookup import Lookup
from pulsemill.sources.versioned import VersionedTable, keep_all
from pulsemill.streaming.sinks import Sink
from pulsemill.workspace import materialize

_DEDUP_KEY = (*DAY_AND_TYPE, "event_id")


@dataclass(frozen=True)
class DailyStatistics:
    """Running untrimmed count, mean, stddev and exact distinct id count per day and device type.

    Each batch writes only its own moments and new ids. For days within ``recent``, new ids are
    detected from streaming state, which holds one counter per id. Older days are evicted from
    state and their events are checked against that day's stored ids, so late events always count.
    """

    rules: ReportRules = DEFAULT_RULES
    recent: str = "3 days"

    def start(self, messages: DataFrame, sink: Sink) -> StreamingQuery:
        """Start or resume the statistics query without double-counting messages."""
        totals_table = _get_totals_table(messages.sparkSession, sink)
        ids_table = VersionedTable(
            messages.sparkSession, f"{sink.path}/ids", order=["event_date"]
        )

        def process_batch(batch_df: DataFrame, version: int) -> None:
            batch_df = materialize(batch_df)
            new_ids = _find_new_ids(batch_df, ids_table, version)
            ids_table.upsert(new_ids, version)
            new_id_counts = new_ids.groupBy(*DAY_AND_TYPE).agg(
                count("*").alias("events_per_day")
            )
            moments = daily_moments(batch_df.filter(col("event_duration").isNotNull()))
            totals_table.upsert(
                moments.join(new_id_counts, list(DAY_AND_TYPE), "left"), version
            )

        events = finite_report_input(clean_events(messages), self.rules.zone).select(
            *_DEDUP_KEY, "event_duration"
        )
        # Unlike dropDuplicates, an aggregation combines duplicates of a hot key before the shuffle.
        occurrence_counts = (
            events.dropna(subset="event_id")
            .withColumn("day", day_start(col("event_date")))
            .withWatermark("day", self.recent)
            .groupBy("day", *_DEDUP_KEY)
            .agg(count("*").alias("copies_so_far"))
            .drop("day")
        )
        return sink.update(
            totals_table,
            events.unionByName(occurrence_counts, allowMissingColumns=True),
            process_batch,
        )

    def read(self, spark: SparkSession, sink: Sink) -> DataFrame:
        """Read the statistics as of the last completed batch."""
        qualified = (col("events_per_day") >= self.rules.min_events).alias("qualified")
        count_columns = ("event_rows", "events_per_day")
        moment_columns = ("mean_duration", "std_duration")
        return (
            _get_totals_table(spark, sink)
            .read()
            .select(*DAY_AND_TYPE, *count_columns, qualified, *moment_columns)
        )


def _get_totals_table(spark: SparkSession, sink: Sink) -> VersionedTable:
    return VersionedTable(spark, f"{sink.path}/totals", _merge_moments)


def _find_new_ids(
    batch_df: DataFrame, ids_table: VersionedTable, version: int
) -> DataFrame:
    """Return the ids first seen in this batch.

    An id is new if its running count equals its count in this batch. Ids behind the watermark
    have no running count and are checked against ``ids_table`` instead.
    """
    is_new = F.max("copies_so_far") == count("event_duration")
    batch_ids = materialize(
        batch_df.dropna(subset="event_id")
        .groupBy(*_DEDUP_KEY)
        .agg(is_new.alias("is_new"))
    )
    late_ids = batch_ids.filter(col("is_new").isNull()).select(*_DEDUP_KEY)
    if version > 1 and (days := collect_epoch_days(late_ids)):
        stored_ids = filter_by_epoch_days(ids_table.read(as_of=version - 1), days)
        late_ids = Lookup(late_ids, _DEDUP_KEY).found_in(stored_ids).exclude(late_ids)
    return batch_ids.filter("is_new").select(*_DEDUP_KEY).union(late_ids)


def _merge_moments(table: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge per-batch moments, shifting by each group's minimum mean for numerical stability."""
    row_count = col("event_rows")
    total_count = F.sum("event_rows")
    delta = col("mean_duration") - col("least_mean")
    mean_delta = F.sum(row_count * delta) / total_count
    sum_sq_within = zeroifnull(F.sum((row_count - 1) * col("std_duration") ** 2))
    sum_sq_between = greatest(
        F.sum(row_count * delta**2) - total_count * mean_delta**2, lit(0.0)
    )
    return (
        keep_all(table, changes)
        .withColumn(
            "least_mean", F.min("mean_duration").over(Window.partitionBy(*DAY_AND_TYPE))
        )
        .groupBy(*DAY_AND_TYPE)
        .agg(
            total_count.alias("event_rows"),
            (F.min("least_mean") + mean_delta).alias("mean_duration"),
            sqrt(try_divide(sum_sq_within + sum_sq_between, total_count - 1)).alias(
                "std_duration"
            ),
            zeroifnull(F.sum("events_per_day")).alias("events_per_day"),
        )
    )
