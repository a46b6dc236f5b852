"""Parse, validate and serialize events. All transformations support batch and streaming input."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    lit,
    unix_date,
    when,
)

from pulsemill.functions import payloads
from pulsemill.functions.rows import evaluate_once
from pulsemill.functions.times import (
    UTC,
    calendar_day,
    day_start,
    format_event_time,
    parse_event_time,
)
from pulsemill.schema import ARRIVAL_COLUMNS, EVENT_COLUMNS, POSITION_COLUMNS

# Name of the observation that reports the rejected message count in streaming query progress.
REJECTS_OBSERVATION = "rejects"
# Maximum number of time ranges pushed down to a scan for data skipping.
_MAX_SCAN_RANGES = 64


def has_time() -> Column:
    """Return whether a row has an event time."""
    return col("event_time").isNotNull()


def has_positive_duration() -> Column:
    """Return whether the duration is positive. True for NaN and +infinity; null if missing."""
    return col("event_duration") > 0


def is_clean() -> Column:
    """Return whether a parsed message or stored row is a valid event. Never null."""
    return coalesce(has_time() & has_positive_duration(), lit(False))


def parse_event_json(messages: DataFrame) -> DataFrame:
    """Rename ``value`` to ``payload`` and parse it into the ``event`` struct, null if malformed."""
    text = payloads.decode_payload(col("payload"))
    event = col("event")
    parse_result = col("scan")
    return (
        messages.withColumnRenamed("value", "payload")
        .withColumn("scan", evaluate_once(payloads.parse_typed(text)))
        .withColumn("event", payloads.extract_typed_event(parse_result))
        .withColumn(
            "scan", evaluate_once(when(event.isNull(), payloads.parse_untyped(text)))
        )
        .withColumn(
            "event", coalesce(event, payloads.extract_untyped_event(parse_result, text))
        )
        .drop("scan")
    )


def flatten_event(parsed: DataFrame) -> DataFrame:
    """Flatten ``event`` into its six fields and add ``is_object``, true if it was non-null."""
    is_object = col("event").isNotNull().alias("is_object")
    return parsed.select("*", is_object, "event.*").drop("event")


def with_event_time(events: DataFrame) -> DataFrame:
    """Parse the device's timestamp string into ``event_time``, null if unparseable."""
    return events.withColumn(
        "event_time", evaluate_once(parse_event_time(col("event_timestamp")))
    )


def ensure_event_time(events: DataFrame) -> DataFrame:
    """Derive ``event_time`` if the column is missing. Existing nulls are not backfilled."""
    return events if "event_time" in events.columns else with_event_time(events)


def with_event_date(events: DataFrame, zone: str = UTC) -> DataFrame:
    """Add ``event_date``, the calendar day of the event in ``zone``."""
    return events.withColumn("event_date", calendar_day(col("event_time"), zone))


def collect_epoch_days(df: DataFrame) -> list[int]:
    """Collect distinct ``event_date`` values as epoch days. The date range bounds the size."""
    return [day for (day,) in df.select(unix_date("event_date")).distinct().collect()]


def filter_by_dates(
    events: DataFrame, days: Sequence[date], zone: str = UTC
) -> DataFrame:
    """Filter events to the given dates, using a predicate that can be pushed down to the scan."""
    return filter_by_epoch_days(
        events, [(day - date(1970, 1, 1)).days for day in days], zone
    )


def filter_by_epoch_days(
    events: DataFrame, days: Sequence[int], zone: str = UTC
) -> DataFrame:
    """Like :func:`filter_by_dates`, but for any number of days since the Unix epoch."""

    def to_date(day: int) -> Column:
        return date_from_unix_date(lit(day))

    dates = [to_date(day) for day in days]
    if zone == UTC and "event_date" in events.columns:
        return events.filter(col("event_date").isin(dates))
    time = col("event_time")
    range_predicates = (
        (time >= day_start(to_date(first), zone))
        & (time < day_start(to_date(last + 1), zone))
        for first, last in _covering_ranges(sorted(days))
    )
    prefiltered = ensure_event_time(events).filter(
        reduce(or_, range_predicates, lit(False))
    )
    return prefiltered.filter(calendar_day(time, zone).isin(dates))


def _covering_ranges(days: list[int]) -> list[tuple[int, int]]:
    """Return inclusive ranges covering the sorted ``days``, split at the largest gaps."""
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > 1
    ]
    largest_gaps = sorted(
        nlargest(_MAX_SCAN_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [*days[:1], *chain.from_iterable(largest_gaps), *days[-1:]]
    return list(zip(bounds[::2], bounds[1::2]))


def filter_valid_time(events: DataFrame) -> DataFrame:
    """Drop events whose time is missing or could not be parsed."""
    return events.filter(has_time())


def filter_positive_duration(events: DataFrame) -> DataFrame:
    """Drop events whose duration is missing, zero or negative."""
    return events.filter(has_positive_duration())


def valid_events(events: DataFrame) -> DataFrame:
    """Keep events with a time and a positive duration. Any other field may be null."""
    return filter_valid_time(filter_positive_duration(events))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into typed fields and an event time, keeping its position and payload."""
    return with_event_time(flatten_event(parse_event_json(messages)))


def clean_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and return the valid events with their arrival time and position."""
    return (
        parse_messages(messages)
        .filter(is_clean())
        .select(*ARRIVAL_COLUMNS, *EVENT_COLUMNS)
    )


def clean_events(messages: DataFrame) -> DataFrame:
    """Parse messages and return the valid events in the event table schema."""
    return parse_messages(messages).filter(is_clean()).select(*EVENT_COLUMNS)


def clean_events_with_metrics(messages: DataFrame) -> DataFrame:
    """Like :func:`clean_events`, but report per-batch reject counts as ``REJECTS_OBSERVATION``."""
    parsed = parse_messages(messages).observe(
        REJECTS_OBSERVATION, count_if(~is_clean()).alias("messages")
    )
    return parsed.filter(is_clean()).select(*EVENT_COLUMNS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with the first matching rejection reason and the raw payload."""
    size = payloads.payload_bytes(col("payload"))
    reason = (
        when(size == 0, "empty")
        .when(~col("is_object"), "malformed")
        .when(~has_time(), "bad_time")
        .when(col("event_duration").isNull(), "no_duration")
        .otherwise("non_positive_duration")
    )
    rejected = parse_messages(messages).filter(~is_clean())
    return rejected.select(
        *POSITION_COLUMNS,
        "broker_time",
        reason.alias("reason"),
        size.alias("payload_bytes"),
        "payload"
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize every row, valid or not, to a JSON payload with its event time in UTC."""
    timestamp = format_event_time(col("event_time"))
    with_timestamp = ensure_event_time(events).withColumn("event_timestamp", timestamp)
    return with_timestamp.select(payloads.encode_event_json().alias("value"))
