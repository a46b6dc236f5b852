"""Measure event lateness and its impact on windowed metrics.

All functions expect valid events with a ``broker_time`` column.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    floor,
    inline,
    lit,
    struct,
    when,
)

from pulsemill.functions.measures import power_of_two_bucket, nearest_rank
from pulsemill.functions.times import DAY, period_index, seconds_between
from pulsemill.operators.report import percentile_label
from pulsemill.operators.windows import tumbling_window
from pulsemill.schema import SENSOR_KEYS
from pulsemill.skew.groups import Groups
from pulsemill.skew.lookup import null_safe_join
from pulsemill.skew.ordered import (
    Running,
    with_preceding_aggregates,
    with_preceding_aggregates_in_groups,
)
from pulsemill.skew.quantiles import exact_quantile
from pulsemill.skew.ranks import GROUP_ROWS, values_at_ranks
from pulsemill.workspace import materialize

# The ingest job's default watermark delay and trigger interval.
ALLOWED_LATENESS = timedelta(minutes=2)
BATCH_INTERVAL = timedelta(seconds=20)


def delay_profile(
    arrivals: DataFrame,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    quantiles: Sequence[float] = (0.5, 0.95, 0.99),
) -> DataFrame:
    """Summarize event-to-broker delay in seconds per device type, with exact percentiles."""
    delay_expr = seconds_between(col("event_time"), col("broker_time"))
    delay = col("delay")
    delays = materialize(arrivals.select("device_type", delay_expr.alias("delay")))
    counts = delays.groupBy("device_type").agg(
        F.count("*").alias("event_rows"),
        count_if(delay > allowed_lateness.total_seconds()).alias("over_allowance"),
        count_if(delay < 0).alias("ahead"),
        F.max(delay).alias("max_seconds"),
    )
    ranks = {
        f"{percentile_label(q)}_seconds": partial(nearest_rank, q) for q in quantiles
    }
    percentiles = values_at_ranks(delays, ["device_type"], delay, ranks).drop(
        GROUP_ROWS
    )
    return null_safe_join(counts, percentiles, ["device_type"])


def redelivery_delays(arrivals: DataFrame) -> DataFrame:
    """Build a per-type log2 histogram of the delay between an event's first and last delivery.

    Duplicates share an event ID, sensor and event time. ``covered_share`` is the fraction of
    redelivered events that a consumer retaining state for ``within_seconds`` fully deduplicates.
    """
    delay = seconds_between(F.min("broker_time"), F.max("broker_time"))
    running_window = Window.partitionBy("device_type").orderBy("within_seconds")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.sum("redelivered_events")
    return (
        arrivals.filter(col("event_id").isNotNull())
        .groupBy("event_id", *SENSOR_KEYS, "event_time")
        .agg((F.count("*") - 1).alias("extra_copies"), delay.alias("delay"))
        .filter(col("extra_copies") > 0)
        .groupBy(
            "device_type", power_of_two_bucket(col("delay")).alias("within_seconds")
        )
        .agg(
            F.count("*").alias("redelivered_events"),
            F.sum("extra_copies").alias("extra_copies"),
        )
        .withColumn(
            "covered_share", count.over(running_window) / count.over(full_window)
        )
    )


def watermark_losses(
    arrivals: DataFrame,
    delays: Sequence[int] = (30, 60, 120, 300, 900, 3600),
    batch_interval: timedelta = BATCH_INTERVAL,
) -> DataFrame:
    """Count the events that each watermark delay, in seconds, would drop from the metrics.

    An event is dropped if the maximum event time in earlier batches is at least the delay past
    the end of its window.
    """
    batch = period_index(col("broker_time"), batch_interval).alias("batch")
    batch_stats = materialize(
        arrivals.groupBy(batch, tumbling_window(), "device_type").agg(
            F.count("*").alias("events"), F.max("event_time").alias("newest")
        )
    )
    # Preceding windows in the same batch end no later than this one, so they cannot close it.
    timeline = with_preceding_aggregates(
        batch_stats,
        [],
        ["batch", "window"],
        slices=[floor(col("batch") / (DAY / batch_interval)), col("batch")],
        totals={"newest": Running(F.max, col("newest"))},
    )
    lateness = seconds_between(col("window.end"), col("newest"))
    dropped_counts = [F.sum(when(lateness >= delay, col("events"))) for delay in delays]
    windows = timeline.groupBy("window", "device_type").agg(
        F.sum("events").alias("events"), array(*dropped_counts).alias("lost")
    )

    def summarize_delay(index: int, delay: int) -> Column:
        return struct(
            lit(delay).alias("delay_seconds"),
            coalesce(F.sum("events"), lit(0)).alias("clean_events"),
            coalesce(F.sum(col("lost")[index]), lit(0)).alias("dropped_events"),
            F.count(col("lost")[index]).alias("affected_windows"),
        )

    summaries = array(
        *(summarize_delay(index, delay) for index, delay in enumerate(delays))
    )
    return windows.agg(summaries.alias("outcomes")).select(inline("outcomes"))


def audit_clock_skew(
    arrivals: DataFrame, tolerance: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Report each device's clock skew ahead of the broker and its out-of-order event count."""
    timestamps = materialize(
        arrivals.select("device_id", "broker_time", "event_time").dropna()
    )
    clock_skew = seconds_between(col("broker_time"), col("event_time"))
    devices = Groups.measure(timestamps, ["device_id"])
    medians = exact_quantile(devices, clock_skew, 0.5, "median_lead_seconds")
    # Break ties by event time so that simultaneous arrivals are not counted as out of order.
    timeline = with_preceding_aggregates_in_groups(
        devices,
        ["broker_time", "event_time"],
        {"newest": Running(F.max, col("event_time"))},
    )
    counts = timeline.groupBy("device_id").agg(
        F.max(clock_skew).alias("max_lead_seconds"),
        count_if(clock_skew > tolerance.total_seconds()).alias("far_ahead"),
        count_if(col("event_time") < col("newest")).alias("out_of_order"),
    )
    return medians.withColumnRenamed(GROUP_ROWS, "event_rows").join(counts, "device_id")


def window_timeliness(
    arrivals: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compare the mean of on-time events with the mean of all events, per window and type."""
    lateness = seconds_between(col("window.end"), col("broker_time"))
    is_late = lateness > allowed_lateness.total_seconds()
    return (
        arrivals.select("*", tumbling_window())
        .groupBy("window", "device_type")
        .agg(
            count_if(~is_late).alias("on_time_events"),
            count_if(is_late).alias("late_events"),
            avg(when(~is_late, col("value"))).alias("published_avg"),
            avg("value").alias("corrected_avg"),
        )
    )
