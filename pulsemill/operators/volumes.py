"""Event volume and measurement aggregations: counts, heavy hitters and rollups."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    unix_date,
    when,
)

from pulsemill.functions.measures import finite_or_null
from pulsemill.functions.sketches import distinct_sketch
from pulsemill.functions.times import DAY, HOUR, period_start
from pulsemill.operators import report
from pulsemill.operators.events import filter_valid_time, valid_events, with_event_date
from pulsemill.operators.report import DEFAULT_RULES, ReportRules
from pulsemill.schema import DAY_AND_TYPE
from pulsemill.skew.ordered import top_n_per_group


def daily_sketches(events: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of event and device ids per device type and day."""
    return (
        report.report_input(events)
        .groupBy(*DAY_AND_TYPE)
        .agg(
            count("*").alias("event_rows"),
            distinct_sketch("event_id").alias("event_sketch"),
            distinct_sketch("device_id").alias("device_sketch"),
        )
    )


def estimate_range(sketches: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Estimate distinct events and devices per device type over an inclusive date range."""
    in_range = sketches.filter(col("event_date").between(first_day, last_day))
    return in_range.groupBy("device_type").agg(*_sketch_aggregates())


def estimate_days_and_total(sketches: DataFrame) -> DataFrame:
    """Estimate daily and total distinct events and devices per type. Totals have a null date."""
    grouping_sets = [list(DAY_AND_TYPE), ["device_type"]]
    return sketches.groupingSets(grouping_sets, *DAY_AND_TYPE).agg(
        *_sketch_aggregates()
    )


def _sketch_aggregates() -> list[Column]:
    return [
        F.sum("event_rows").alias("event_rows"),
        hll_sketch_estimate(hll_union_agg("event_sketch")).alias("approx_events"),
        hll_sketch_estimate(hll_union_agg("device_sketch")).alias("approx_devices"),
    ]


def type_qualification(
    events: DataFrame,
    first_day: date,
    last_day: date,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Summarise how consistently each device type meets the daily volume threshold.

    ``every_day`` flags the types that meet it on every day from ``first_day`` to ``last_day``.
    """
    volume = col("events_per_day")
    day = col("event_date")
    meets_threshold = volume >= rules.min_events
    # Gaps and islands: with one row per type and day, the date minus the running count of
    # qualifying days is constant within a streak.
    date_window = Window.partitionBy("device_type").orderBy("event_date")
    streak_id = when(
        meets_threshold, unix_date(day) - count_if(meets_threshold).over(date_window)
    )
    streaks = (
        report.daily_volume(report.report_input(events, rules.zone))
        .withColumn("streak", streak_id)
        .withColumn(
            "length", count("streak").over(Window.partitionBy("device_type", "streak"))
        )
    )
    qualifying_days_in_range = count_if(
        meets_threshold & day.between(first_day, last_day)
    )
    return streaks.groupBy("device_type").agg(
        count("*").alias("days_seen"),
        count_if(meets_threshold).alias("days_passed"),
        F.min(volume).alias("min_volume"),
        F.max(volume).alias("max_volume"),
        F.max("length").alias("longest_streak"),
        (qualifying_days_in_range == (last_day - first_day).days + 1).alias(
            "every_day"
        ),
    )


def heavy_devices(events: DataFrame, k: int = 100) -> DataFrame:
    """Find heavy hitters: devices that account for at least ``1/k`` of a day's rows.

    Despite its name, ``approx_rows`` is exact, since counting per device shuffles very little data.
    """
    device_events = with_event_date(filter_valid_time(events)).filter(
        col("device_id").isNotNull()
    )
    device_counts = device_events.groupBy("event_date", "device_id").agg(
        count("*").alias("approx_rows")
    )
    daily_totals = device_counts.groupBy("event_date").agg(
        F.sum("approx_rows").alias("day_rows")
    )
    # At most k devices can each have 1/k of the rows, so the top k include every heavy hitter.
    top_devices = top_n_per_group(
        device_counts, ["event_date"], [desc("approx_rows")], k, "place"
    )
    is_heavy_hitter = col("approx_rows") * k >= col("day_rows")
    return (
        top_devices.drop("place")
        .join(daily_totals, "event_date")
        .filter(is_heavy_hitter)
    )


def value_rollups(events: DataFrame) -> DataFrame:
    """Compute hourly and daily counts, distinct devices and mean/min/max values per device type."""
    value = finite_or_null(col("value"))
    readings = valid_events(events).select(
        col("event_time").alias("period_start"),
        "device_type",
        "device_id",
        lit(1).alias("event_rows"),
        value.isNotNull().cast("int").alias("value_rows"),
        *(value.alias(name) for name in ("value_sum", "min_value", "max_value")),
    )
    # Days are rolled up from the hourly rows, so the events are scanned and shuffled once.
    hourly = _aggregate_by_device(readings, HOUR)
    return _aggregate_by_type(hourly, "hour").unionByName(
        _aggregate_by_type(_aggregate_by_device(hourly, DAY), "day")
    )


def _aggregate_by_device(partial_aggregates: DataFrame, period: timedelta) -> DataFrame:
    start = period_start(col("period_start"), period).alias("period_start")
    return partial_aggregates.groupBy(start, "device_type", "device_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("event_rows", "value_rows", "value_sum")
        ),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def _aggregate_by_type(device_aggregates: DataFrame, grain: str) -> DataFrame:
    return device_aggregates.groupBy(
        lit(grain).alias("grain"), "period_start", "device_type"
    ).agg(
        F.sum("event_rows").alias("event_rows"),
        F.sum("value_rows").alias("value_rows"),
        count("device_id").alias("devices"),
        try_divide(F.sum("value_sum"), F.sum("value_rows")).alias("avg_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
