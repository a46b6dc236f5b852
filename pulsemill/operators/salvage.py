"""Recovery of events from rejected messages that can be repaired unambiguously."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    json_object_keys,
    lower,
    regexp_replace,
    rpad,
    timestamp_micros,
    when,
)

from pulsemill.functions.payloads import decode_payload
from pulsemill.functions.times import format_event_time
from pulsemill.operators import events
from pulsemill.schema import EVENT_COLUMNS, POSITION_COLUMNS

_ARRAY_WRAPPER_PATTERN = r"(?s)^\s*\[(.*)\]\s*\z"
_QUOTED_NUMBER_PATTERN = (
    r'("(?:event_duration|value)"\s*:\s*)"(-?(?:0|[1-9]\d*)(?:\.\d+)?)"'
)
_REQUIRED_FIELDS = ("event_timestamp", "event_duration")
# Epoch seconds have 10 digits and epoch milliseconds have 13, for dates from 2001 to 2286.
_EPOCH_NUMBER_PATTERN = r"^[1-9]\d{9}(?:\d{3})?\z"
_MICROSECOND_DIGITS = 16


def salvage_events(rejected: DataFrame) -> DataFrame:
    """Repair quarantined messages and return the valid events with their original ``reason``.

    Only unambiguous repairs are applied, so truncated payloads, day-first dates and missing
    durations stay rejected. The result can be republished to the topic.
    """
    unwrapped = regexp_replace(
        decode_payload(col("payload")), _ARRAY_WRAPPER_PATTERN, "$1"
    )
    decoded = rejected.select(*POSITION_COLUMNS, "reason", unwrapped.alias("value"))
    for field_name in _REQUIRED_FIELDS:
        decoded = decoded.withColumn(
            "value", _normalize_field_case(col("value"), field_name)
        )
    return (
        decoded.withColumn(
            "value",
            regexp_replace("value", _QUOTED_NUMBER_PATTERN, "$1$2").cast("binary"),
        )
        .transform(events.parse_event_json)
        .transform(events.flatten_event)
        .withColumn("event_timestamp", _format_epoch_timestamp(col("event_timestamp")))
        .transform(events.with_event_time)
        .filter(events.is_clean())
        .select(*POSITION_COLUMNS, "reason", *EVENT_COLUMNS)
    )


def _normalize_field_case(json_text: Column, field_name: str) -> Column:
    """Rename case variants of ``field_name`` to it if the top level has exactly one variant."""
    matching_keys = F.filter(
        json_object_keys(json_text), lambda key: lower(key) == field_name
    )
    renamed = regexp_replace(json_text, rf'(?i)"{field_name}"\s*:', f'"{field_name}":')
    return when(array_size(array_distinct(matching_keys)) == 1, renamed).otherwise(
        json_text
    )


def _format_epoch_timestamp(raw_timestamp: Column) -> Column:
    micros = rpad(raw_timestamp, _MICROSECOND_DIGITS, "0").try_cast("long")
    formatted = format_event_time(timestamp_micros(micros))
    return when(raw_timestamp.rlike(_EPOCH_NUMBER_PATTERN), formatted).otherwise(
        raw_timestamp
    )
