"""Timestamp parsing, formatting and bucketing, independent of the session time zone."""

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    length,
    lit,
    lpad,
    pmod,
    regexp_replace,
    substr,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

UTC = "UTC"
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Accepted ISO-8601 formats. Spark's cast is more lenient: it would assign the job's run date to a
# time-only string, and parse a short number as a year.
_DATE_HOUR_MINUTE = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_FULL_TIMESTAMP = rf"^{_DATE_HOUR_MINUTE}{_SECONDS}{_ZONE}\z"
_WITHOUT_ZONE = rf"^(?:{_DATE_HOUR_MINUTE}(?:{_SECONDS})?|\d{{4}}(?:-\d\d){{0,2}})\z"
_WITHOUT_SECONDS = rf"^({_DATE_HOUR_MINUTE})({_ZONE})\z"
_TIMESTAMP_PADDING = "0000-01-01T00:00:00"


def parse_event_time(text: Column) -> Column:
    """Parse ISO-8601 ``text`` as a timestamp, returning null if it is invalid.

    Offsets are honoured, the zone defaults to UTC, and a date, month or year resolves to its start.
    """
    padding = substr(lit(_TIMESTAMP_PADDING), length(text) + 1)
    normalized = (
        when(text.rlike(_FULL_TIMESTAMP), text)
        .when(text.rlike(_WITHOUT_ZONE), concat(text, padding, lit("Z")))
        .when(
            text.rlike(_WITHOUT_SECONDS),
            regexp_replace(text, _WITHOUT_SECONDS, "$1:00$2"),
        )
    )
    return normalized.try_cast("timestamp_ltz")


def format_event_time(timestamp: Column) -> Column:
    """Format as ISO-8601 in UTC with microseconds, such as ``2025-03-24T10:11:12.000000+00:00``."""
    # date_format uses the session time zone, so derive the time fields from epoch microseconds.
    micros_of_day = pmod(unix_micros(timestamp), lit(to_micros(DAY)))

    def format_field(unit_micros: int, modulus: int, width: int) -> Column:
        return lpad(
            (floor(micros_of_day / unit_micros) % modulus).cast("string"), width, "0"
        )

    return concat(
        calendar_day(timestamp).cast("string"),
        lit("T"),
        format_field(to_micros(HOUR), 24, 2),
        lit(":"),
        format_field(to_micros(MINUTE), 60, 2),
        lit(":"),
        format_field(1_000_000, 60, 2),
        lit("."),
        format_field(1, 1_000_000, 6),
        lit("+00:00"),
    )


def calendar_day(timestamp: Column, zone: str = UTC) -> Column:
    """Return the date of a timestamp in ``zone``."""
    local_time = timestamp if zone == UTC else from_utc_timestamp(timestamp, zone)
    return date_from_unix_date(period_index(local_time, DAY).cast("int"))


def day_start(day: Column, zone: str = UTC) -> Column:
    """Return the timestamp at which a date starts in ``zone``."""
    midnight = timestamp_seconds(unix_date(day).cast("long") * seconds(DAY))
    return midnight if zone == UTC else to_utc_timestamp(midnight, zone)


def day_hours(day: Column, zone: str) -> Column:
    """Return the number of hours in a date in ``zone``, which is 23 or 25 on DST transitions."""
    day_seconds = seconds_between(
        day_start(day, zone), day_start(date_add(day, 1), zone)
    )
    return F.round(day_seconds / seconds(HOUR)).cast("int")


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of a timestamp's epoch-aligned period, with ``duration`` in whole seconds."""
    return floor(unix_seconds(timestamp) / seconds(duration))


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return timestamp_seconds(period_index(timestamp, duration) * seconds(duration))


def hour_of_day(timestamp: Column) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` is before ``start``."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal. A naive datetime is treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return timestamp_micros(lit(to_micros(aware_dt - _EPOCH)))


def collect_timestamp_literal(df: DataFrame, aggregate: Column) -> Column:
    """Eagerly evaluate ``aggregate`` over ``df`` and return the result as a timestamp literal."""
    return timestamp_micros(lit(df.agg(unix_micros(aggregate)).first()[0]).cast("long"))


def shift_timestamp(timestamp: Column, delta: timedelta) -> Column:
    """Add ``delta`` to a timestamp, unaffected by DST transitions in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(delta))


def parse_interval(text: str) -> timedelta:
    """Parse a Spark window duration string, such as ``1 minute 30 seconds``."""
    parts = re.findall(r"([\d.]+)\s*([a-z]+?)s?\b", text.lower())
    return timedelta(**{f"{unit}s": float(amount) for amount, unit in parts})


def seconds(duration: timedelta) -> int:
    """Convert a duration to whole seconds."""
    return duration // timedelta(seconds=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)
