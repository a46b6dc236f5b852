"""SparkSession creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One class loader and a larger cache let streams and their batches share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_JOB_DEFAULTS = {
    # Results never depend on the session time zone; this only affects how previews are displayed.
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this type has Parquet statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession and apply the job defaults to any unset config keys.

    The Spark UI is disabled unless ``options`` enables it.
    """
    settings = {**_STARTUP_DEFAULTS, **(options or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    for key, value in _get_missing_settings(spark, _JOB_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to any config keys that are unset in the session."""
    missing_settings = _get_missing_settings(spark, defaults)
    try:
        for key, value in missing_settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


def _get_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
