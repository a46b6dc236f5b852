"""Device state derived from messages: latest readings and inactivity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, struct

from pulsemill.functions.times import period_index, seconds_between
from pulsemill.operators.events import clean_messages
from pulsemill.schema import ARRIVAL_COLUMNS, SENSOR_KEYS

INACTIVITY_GAP = timedelta(minutes=30)


def latest_readings(messages: DataFrame) -> DataFrame:
    """Return each sensor's latest valid event, by event time then arrival, and its event count."""
    latest = F.max(
        struct("event_time", *ARRIVAL_COLUMNS, "event_id", "event_duration", "value")
    )
    return (
        clean_messages(messages)
        .dropna(subset=list(SENSOR_KEYS))
        .groupBy(*SENSOR_KEYS)
        .agg(
            latest["event_id"].alias("last_event_id"),
            latest["event_time"].alias("last_event_time"),
            latest["event_duration"].alias("last_duration"),
            latest["value"].alias("last_value"),
            F.min("event_time").alias("first_event_time"),
            count("*").alias("event_rows"),
        )
    )


def build_activity_spans(
    arrivals: DataFrame, max_gap: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Aggregate ``device_id`` and ``broker_time`` pairs into spans of continuous activity.

    A period of length ``max_gap`` cannot contain a longer gap, so only its first and last arrival
    are needed, regardless of message volume.
    """
    period = period_index(col("broker_time"), max_gap).alias("period")
    spans = arrivals.groupBy("device_id", period).agg(
        F.min("broker_time").alias("heard_from"),
        F.max("broker_time").alias("silent_since"),
    )
    return spans.drop("period")


def merge_spans(spans: DataFrame, max_gap: timedelta = INACTIVITY_GAP) -> DataFrame:
    """Sessionize each device's spans by merging those at most ``max_gap`` apart.

    Adds ``heard_again``, the start of the next session. Input spans may overlap and be out of
    order, so a late message can still shorten an inactivity gap.
    """
    window = Window.partitionBy("device_id").orderBy("heard_from", "silent_since")
    previous_end = F.max("silent_since").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        seconds_between(previous_end, col("heard_from")) > max_gap.total_seconds()
    )
    return (
        spans.withColumn("ends_silence", is_new_session)
        .withColumn("span", count_if("ends_silence").over(window))
        .groupBy("device_id", "span")
        .agg(
            F.min("heard_from").alias("heard_from"),
            F.max("silent_since").alias("silent_since"),
        )
        .drop("span")
        .withColumn("heard_again", lead("heard_from").over(window))
    )
