"""Synthetic events for deployment smoke tests and load tests."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    conv,
    floor,
    format_string,
    get,
    lit,
    regexp_replace,
    sha2,
    substring,
    timestamp_micros,
    unix_micros,
)

from pulsemill.functions.times import format_event_time, timestamp_literal, to_micros


@dataclass(frozen=True)
class Fleet:
    """An event generator for simulated devices. The defaults define the standard demo fleet.

    Device, type, duration and value are sampled uniformly and independently for each event.
    Samples are derived by hashing the seed and sequence number, so task retries are deterministic.
    """

    devices: int = 50
    device_types: tuple[str, ...] = ("sensor_temp", "sensor_humidity", "sensor_motion")
    durations: tuple[float, float] = (10.0, 500.0)
    values: tuple[float, float] = (0.0, 100.0)
    events_per_second: int = 5
    seed: int = 0

    def table(self, spark: SparkSession, num_rows: int, start: datetime) -> DataFrame:
        """Generate ``num_rows`` events at regular intervals from ``start``."""
        elapsed_micros = floor(
            col("id") * to_micros(timedelta(seconds=1)) / self.events_per_second
        )
        event_time = timestamp_micros(
            unix_micros(timestamp_literal(start)) + elapsed_micros
        )
        return self._events(
            spark.range(num_rows).select("id", event_time.alias("event_time"))
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Generate an unbounded stream of events timestamped with the current time."""
        rate_reader = spark.readStream.format("rate").option(
            "rowsPerSecond", self.events_per_second
        )
        return self._events(rate_reader.load().toDF("event_time", "id"))

    def _events(self, sequence_df: DataFrame) -> DataFrame:
        hash_input = concat_ws(":", lit(self.seed), "id", unix_micros("event_time"))
        device_types = array(*map(lit, self.device_types))
        return sequence_df.withColumn("bits", sha2(hash_input, 256)).select(
            _uuid().alias("event_id"),
            format_string("dev-%03d", _random_int(0, self.devices) + 1).alias(
                "device_id"
            ),
            get(device_types, _random_int(1, len(self.device_types)).cast("int")).alias(
                "device_type"
            ),
            format_event_time(col("event_time")).alias("event_timestamp"),
            _uniform(2, self.durations, decimals=3).alias("event_duration"),
            _uniform(3, self.values, decimals=2).alias("value"),
            "event_time",
        )


def _uuid() -> Column:
    """Build a version 4 UUID from the first half of the hash."""
    return regexp_replace(
        "bits", "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-4$3-a$4-$5"
    )


def _random_int(word_index: int, upper_bound: int) -> Column:
    """Derive an integer in ``[0, upper_bound)`` from one of the hash's last four 32-bit words."""
    return (
        conv(substring("bits", 33 + 8 * word_index, 8), 16, 10).cast("long")
        % upper_bound
    )


def _uniform(word_index: int, bounds: tuple[float, float], decimals: int) -> Column:
    low, high = (round(bound * 10**decimals) for bound in bounds)
    return (_random_int(word_index, high - low + 1) + low) / 10**decimals
