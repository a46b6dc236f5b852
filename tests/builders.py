"""Builders for small test tables. All events, IDs and payloads are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsemill.skew import limits

# Test timestamps are naive datetimes interpreted as UTC.
BASE_TIME = datetime(2024, 1, 1)
FIRST_DAY = BASE_TIME.date()

EVENTS_SCHEMA = (
    "event_id string, device_id string, device_type string, event_timestamp string,"
    " event_duration double, value double, event_time timestamp"
)
MESSAGES_SCHEMA = (
    "partition_id long, message_offset long, broker_time timestamp, value binary"
)
METRICS_SCHEMA = "window struct<start: timestamp, end: timestamp>, device_type string, avg_value double"
COMMIT_LOG_SCHEMA = (
    "sink_name string, batch_id long, partition_id long, from_offset long, until_offset long,"
    " committed_at timestamp"
)

NAN, INFINITY = float("nan"), float("inf")

# Thresholds low enough for small inputs to trigger the hot-key and large-lookup code paths.
LOW_LIMITS_CONF = {
    limits.BROADCAST_BYTES_KEY: "0",
    limits.GROUP_ROWS_KEY: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def timestamp_at(
    seconds: float = 0, *, minutes: float = 0, hours: float = 0, days: float = 0
) -> datetime:
    """Return ``BASE_TIME`` plus the given offset."""
    return BASE_TIME + timedelta(
        days=days, hours=hours, minutes=minutes, seconds=seconds
    )


def arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a multi-partition DataFrame from tuples or dictionaries."""
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def event(**changes: object) -> dict:
    """Build a valid stored event with ``changes``. By default, ``event_timestamp`` matches ``event_time``."""
    event_time = changes.get("event_time", timestamp_at(10))
    return {
        "event_id": "e1",
        "device_id": "d1",
        "device_type": "probe",
        "event_timestamp": event_time and f"{event_time.isoformat()}Z",
        "event_duration": 1.5,
        "value": 2.0,
        "event_time": event_time,
        **changes,
    }


def events(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build an events DataFrame."""
    return table(spark, EVENTS_SCHEMA, rows)


def events_with_durations(
    durations: Iterable[float | None], **changes: object
) -> list[dict]:
    """Build one event per duration, each with a unique ID."""
    return [
        event(**{"event_id": f"e{index}", "event_duration": duration, **changes})
        for index, duration in enumerate(durations)
    ]


def payload(**changes: object) -> bytes:
    """Return the JSON payload for :func:`event` with the same ``changes``."""
    fields = event(**changes)
    del fields["event_time"]
    return json.dumps(fields).encode()


def messages(
    spark: SparkSession,
    payloads: Iterable[bytes | None | tuple[datetime, bytes | None]],
    first_offset: int = 0,
) -> DataFrame:
    """Build messages for one topic partition from payloads or (broker time, payload) pairs."""
    records = (
        (
            offset,
            *(entry if isinstance(entry, tuple) else (timestamp_at(offset), entry)),
        )
        for offset, entry in enumerate(payloads, first_offset)
    )
    return table(spark, MESSAGES_SCHEMA, ((0, *record) for record in records))


def metrics(
    spark: SparkSession, rows: Iterable[tuple[int, str | None, float | None]]
) -> DataFrame:
    """Build a metrics DataFrame from (minutes after ``BASE_TIME``, device type, average value) tuples."""
    windows = (
        (
            {
                "start": timestamp_at(minutes=minute),
                "end": timestamp_at(minutes=minute + 1),
            },
            device_type,
            avg_value,
        )
        for minute, device_type, avg_value in rows
    )
    return table(spark, METRICS_SCHEMA, windows)


@contextmanager
def settings(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
