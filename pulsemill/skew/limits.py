"""Size thresholds for choosing an execution strategy. They never drop rows or reduce accuracy."""

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.pulsemill.broadcastBytes"
GROUP_ROWS_KEY = "spark.pulsemill.groupRows"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured in-memory size, in bytes, of a table to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


def get_group_row_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a group is always processed by a single task."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "50000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count or the default parallelism, whichever is greater."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)
