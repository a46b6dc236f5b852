"""The validation job."""

from pyspark.sql import DataFrame, SparkSession

from pulsemill.operators.quality import profile_columns
from pulsemill.sources.tables import read_table
from pulsemill.workspace import materialize


def run_validation(spark: SparkSession, path: str, preview: int = 20) -> DataFrame:
    """Scan the full table, show ``preview`` rows, and return its column profile.

    Raises if the directory is missing or any of its files is unreadable.
    """
    df = read_table(spark, path)
    if preview:
        df.printSchema()
        df.show(preview, truncate=False)
    return materialize(profile_columns(df))
