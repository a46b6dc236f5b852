"""Read and write tables stored as directories of Parquet or CSV files."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from pulsemill.sources.filesystem import MARK_SUCCESS_KEY, Location

# RFC 4180 quoting, and no trimming: types that differ only in whitespace must stay distinct.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An empty marker file that distinguishes pulsemill output from other directories written by Spark.
_OUTPUT_MARKER = "_pulsemill-output"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its stored schema. Fails if the path is missing or unreadable.

    For a streaming sink, pass its root directory rather than a glob inside it: only then does
    Spark use the sink's metadata log to skip files from uncommitted batches.
    """
    return spark.read.parquet(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a window metrics table, renaming ``time_window`` to ``window`` if present."""
    return read_table(spark, path).withColumnRenamed("time_window", "window")


def write_table(
    rows: DataFrame,
    path: str,
    *,
    inputs: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a job's output as Parquet, overwriting any previous run's output, and read it back.

    ``inputs`` lists the source paths of ``rows``. The output path must not overlap them.
    """
    with _output_writer(rows, path, inputs) as writer:
        writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv_report(
    report_df: DataFrame,
    path: str,
    order_by: Sequence[str],
    *,
    inputs: Sequence[str] = (),
) -> None:
    """Write a report as a single sorted CSV file with a header, overwriting any previous report.

    A single task writes the file, so pass a materialized summary rather than an event table.
    """
    sorted_df = report_df.coalesce(1).sortWithinPartitions(*order_by)
    with _output_writer(sorted_df, path, inputs) as writer:
        writer.options(**_CSV_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by :func:`write_csv_report`."""
    # With the default nullValue, a quoted empty string would be read as null like an empty field.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true", nullValue="\0")
    return reader.csv(path, schema=schema)


@contextmanager
def _output_writer(
    rows: DataFrame, path: str, inputs: Sequence[str]
) -> Iterator[DataFrameWriter]:
    """Yield a writer that may overwrite only previous pulsemill output, never its own input."""
    spark = rows.sparkSession
    output = Location(spark, path)
    for source in inputs:
        if output.overlaps(Location(spark, source)):
            raise ValueError(f"The output {path} overlaps the input {source}.")
    marker_file = output / _OUTPUT_MARKER
    if not marker_file.exists() and output.names():
        raise ValueError(f"{path} is neither empty nor the output of an earlier run.")
    writer = rows.write.mode("overwrite").option(MARK_SUCCESS_KEY, "true")
    try:
        yield writer.option("partitionOverwriteMode", "static")
    finally:
        marker_file.touch()
