"""Running totals of a topic's traffic. Late messages are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from pulsemill.functions.payloads import payload_bytes
from pulsemill.functions.rows import fingerprint
from pulsemill.functions.times import MINUTE, period_start, seconds
from pulsemill.operators.events import is_clean, parse_messages


def partition_totals(messages: DataFrame) -> DataFrame:
    """Return the offset range, message count and payload bytes read from each partition."""
    return messages.groupBy("partition_id").agg(
        F.min("message_offset").alias("first_offset"),
        F.max("message_offset").alias("last_offset"),
        count("*").alias("messages"),
        F.sum(payload_bytes(col("value"))).alias("payload_bytes"),
    )


def ingest_rates(messages: DataFrame) -> DataFrame:
    """Count messages, bytes, clean events and rejects per minute of broker time."""
    minute = period_start(col("broker_time"), MINUTE).alias("minute_start")
    return (
        parse_messages(messages)
        .groupBy(minute)
        .agg(
            count("*").alias("messages"),
            F.sum(payload_bytes(col("payload"))).alias("payload_bytes"),
            count_if(is_clean()).alias("clean_events"),
            count_if(~is_clean()).alias("rejected"),
            (count("*") / seconds(MINUTE)).alias("messages_per_second"),
        )
    )


def reconcile_delivery(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Count sent, received, lost and duplicated events per device type."""
    # The timestamp string is rewritten on publish, so match events on the remaining columns.
    event_fingerprint = fingerprint(
        ["event_id", "device_id", "event_time", "event_duration", "value"]
    )

    def tag_events(events: DataFrame, side: str) -> DataFrame:
        return events.select(
            "device_type", event_fingerprint.alias("event"), lit(1).alias(side)
        )

    count_diff = col("received") - col("sent")
    return (
        tag_events(sent, "sent")
        .unionByName(tag_events(received, "received"), allowMissingColumns=True)
        .groupBy("device_type", "event")
        .agg(count("sent").alias("sent"), count("received").alias("received"))
        .groupBy("device_type")
        .agg(
            F.sum("sent").alias("sent_events"),
            F.sum("received").alias("received_events"),
            F.sum(greatest(-count_diff, lit(0))).alias("lost_events"),
            F.sum(greatest(count_diff, lit(0))).alias("repeated_events"),
        )
    )
