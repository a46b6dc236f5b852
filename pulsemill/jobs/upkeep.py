"""Maintenance jobs for the event table.

Every job leaves its source untouched and writes to a separate location, which is overwritten on
rerun. Readers are switched to the new table once a job has finished.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, regexp_extract

from pulsemill.operators import upkeep, volumes
from pulsemill.operators.events import with_event_date
from pulsemill.operators.sampling import sample_per_group
from pulsemill.schema import DAY_AND_TYPE
from pulsemill.skew.lookup import null_safe_join
from pulsemill.sources.tables import read_table, write_table
from pulsemill.workspace import materialize


def copy_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Copy a table unchanged, for instance to another store, and read the copy back."""
    return write_table(read_table(spark, source), output, inputs=[source])


def deduplicate_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the table with only the latest version of each event id, and read it back."""
    return write_table(
        upkeep.deduplicate(read_table(spark, source)), output, inputs=[source]
    )


def sample_table(
    spark: SparkSession, source: str, output: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Write a random sample of up to ``size`` rows per type and day, and read it back."""
    sample_df = sample_per_group(read_table(spark, source), size, seed)
    return write_table(sample_df, output, inputs=[source])


def sketch_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write daily sketches of the ids, and return the distinct counts estimated from them."""
    sketches_df = volumes.daily_sketches(read_table(spark, source))
    return volumes.estimate_days_and_total(
        write_table(sketches_df, output, inputs=[source])
    )


def repair_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the table with reparsed event times, and return the rows that changed."""
    events_df = read_table(spark, source)
    write_table(upkeep.repair_times(events_df), output, inputs=[source])
    return upkeep.time_repairs(events_df)


def merge_export(
    spark: SparkSession, source: str, export: str, output: str
) -> DataFrame:
    """Write the table plus the export's new events, and return row counts per day and type."""
    events_df = read_table(spark, source)
    new_events_df = upkeep.missing_events(read_table(spark, export), events_df)
    merged_df = events_df.select(*new_events_df.columns).union(new_events_df)
    merged_df = write_table(merged_df, output, inputs=[source, export])

    def tag_rows(df: DataFrame, marker_col: str) -> DataFrame:
        return with_event_date(df).select(*DAY_AND_TYPE, lit(1).alias(marker_col))

    count_before = count("before")
    count_after = count("after")
    return (
        tag_rows(events_df, "before")
        .unionByName(tag_rows(merged_df, "after"), allowMissingColumns=True)
        .groupBy(*DAY_AND_TYPE)
        .agg(
            count_before.alias("rows_before"),
            (count_after - count_before).alias("rows_added"),
            count_after.alias("rows_after"),
        )
    )


def compact_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Compact the table into UTC date partitions, verify it and return daily statistics."""
    events_df = read_table(spark, source)
    source_observation = Observation()
    output_observation = Observation()
    dated_df = with_event_date(
        upkeep.with_checksum(events_df, events_df.columns, source_observation)
    )
    # Rebalancing coalesces a small partition into one file but splits a large one across tasks.
    rebalanced_df = dated_df.hint("rebalance", "event_date")
    compacted_df = write_table(
        rebalanced_df, output, inputs=[source], partition_by=["event_date"]
    )
    daily_stats_df = materialize(
        upkeep.with_checksum(compacted_df, events_df.columns, output_observation)
        .groupBy("event_date")
        .agg(
            count("*").alias("event_rows"),
            count_distinct("event_id").alias("distinct_ids"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    # Spark prunes empty stages from the plan, which also drops their observed metrics.
    checksums = (
        None if daily_stats_df.isEmpty() else (source_observation, output_observation)
    )
    if not upkeep.checksums_match(events_df, compacted_df, checksums):
        raise RuntimeError(f"{output} does not hold the same rows as {source}.")
    return null_safe_join(
        daily_stats_df, _count_files_per_day(spark, output), ["event_date"]
    )


def _count_files_per_day(spark: SparkSession, path: str) -> DataFrame:
    """Count the data files in each date partition without opening them."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    event_date = regexp_extract("path", "/event_date=([^/]+)/[^/]+$", 1).try_cast(
        "date"
    )
    return files_df.groupBy(event_date.alias("event_date")).agg(
        count("*").alias("files")
    )


def expire_events(
    spark: SparkSession,
    source: str,
    output: str,
    cutoff: datetime,
    earlier_summaries: str | None = None,
) -> DataFrame:
    """Replace the events before ``cutoff`` with hourly summaries, and return the hourly view.

    Writes ``output/summaries`` and ``output/events``. If ``source`` holds the events retained by a
    previous run, pass that run's summaries as ``earlier_summaries`` to carry them over.
    """
    events_df = read_table(spark, source)
    inputs = [source]
    summaries_df = upkeep.hourly_summaries(events_df.filter(upkeep.is_expired(cutoff)))
    if earlier_summaries:
        inputs.append(earlier_summaries)
        previous_df = read_table(spark, earlier_summaries)
        summaries_df = upkeep.combine_summaries(summaries_df.unionByName(previous_df))
    retained_df = events_df.filter(~upkeep.is_expired(cutoff))
    retained_df = write_table(retained_df, f"{output}/events", inputs=inputs)
    summaries_df = write_table(summaries_df, f"{output}/summaries", inputs=inputs)
    return upkeep.hourly_view(summaries_df, retained_df)
