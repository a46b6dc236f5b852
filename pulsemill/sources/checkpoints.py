"""Read the commit log of Kafka consumers from their streaming checkpoints.

The log is used to compute consumer lag, latency and coverage, and to let a new run resume from
the committed offsets.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    map_values,
    substring_index,
    try_element_at,
)

# The last line of a checkpoint entry is JSON that maps topic -> partition -> next offset.
_TOPIC_OFFSETS_SCHEMA = "map<string, map<string, long>>"


def read_commit_log(spark: SparkSession, checkpoints: Mapping[str, str]) -> DataFrame:
    """Return one row per sink, batch and partition, given checkpoint paths keyed by sink name.

    Each query must read a single topic. A checkpoint retains only the last
    ``spark.sql.streaming.minBatchesToRetain`` batches, so read it regularly to build a history.
    """
    logs = (
        _read_sink_commit_log(spark, sink_name, path)
        for sink_name, path in checkpoints.items()
    )
    return reduce(DataFrame.union, logs)


def _read_sink_commit_log(
    spark: SparkSession, sink_name: str, checkpoint_path: str
) -> DataFrame:
    def read_entries(subdir: str) -> DataFrame:
        return spark.read.text(f"{checkpoint_path}/{subdir}", wholetext=True)

    batch_id = col("_metadata.file_name").try_cast("long").alias("batch_id")
    end_offsets_df = read_entries("offsets").select(
        batch_id, _parse_offsets().alias("ends")
    )
    commits_df = read_entries("commits").select(
        batch_id, "_metadata.file_modification_time"
    )
    # A batch starts at the previous batch's end offsets; the first uses the initial offsets.
    start_offsets_df = end_offsets_df.select(
        (col("batch_id") + 1).alias("batch_id"), col("ends").alias("starts")
    )
    start_offsets_df = start_offsets_df.union(
        read_entries("sources/0").select(batch_id, _parse_offsets())
    )
    return (
        end_offsets_df.join(start_offsets_df, "batch_id")
        .join(commits_df, "batch_id", "left")
        .select("*", explode("ends").alias("partition", "until_offset"))
        .select(
            lit(sink_name).alias("sink_name"),
            "batch_id",
            col("partition").cast("long").alias("partition_id"),
            # A partition newly added to the topic is read from offset 0.
            coalesce(try_element_at("starts", "partition"), lit(0)).alias(
                "from_offset"
            ),
            "until_offset",
            col("file_modification_time").alias("committed_at"),
        )
    )


def _parse_offsets() -> Column:
    offsets_by_topic = from_json(
        substring_index("value", "\n", -1), _TOPIC_OFFSETS_SCHEMA
    )
    return get(map_values(offsets_by_topic), 0)
