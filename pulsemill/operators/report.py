"""The daily report: a duration percentile per device type and day, excluding outliers."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_distinct, when

from pulsemill.functions import measures
from pulsemill.functions.sketches import has_min_distinct
from pulsemill.functions.times import UTC, day_hours
from pulsemill.operators.events import (
    ensure_event_time,
    has_time,
    is_clean,
    valid_events,
    with_event_date,
)
from pulsemill.schema import DAY_AND_TYPE
from pulsemill.skew.lookup import Lookup
from pulsemill.skew.ranks import GROUP_ROWS, values_at_ranks
from pulsemill.workspace import materialize

# The event columns required to build the report.
REPORT_COLUMNS = (*DAY_AND_TYPE, "event_id", "event_duration")


@dataclass(frozen=True)
class ReportRules:
    """Report configuration. The defaults define the standard report.

    Attributes:
        percentile: The duration percentile to report after trimming, as a fraction.
        sigmas: The outlier threshold, in sample standard deviations from the group mean.
        min_events: The minimum number of distinct event ids per group, counted before trimming.
        zone: The time zone used to group events by calendar day.
    """

    percentile: float = 0.95
    sigmas: float = 3
    min_events: int = 500
    zone: str = UTC

    def __post_init__(self) -> None:
        if not 0 < self.percentile <= 1:
            raise ValueError(
                f"The percentile is a share up to 1, not {self.percentile}."
            )
        if self.sigmas <= 0:
            raise ValueError(f"The outlier limit must be positive, not {self.sigmas}.")

    @property
    def percentile_column(self) -> str:
        """The name of the percentile's output column."""
        return f"{percentile_label(self.percentile)}_event_duration"


DEFAULT_RULES = ReportRules()


def percentile_label(quantile: float) -> str:
    """Format a quantile as a label, such as ``p95`` for 0.95 or ``p99_9`` for 0.999."""
    return f"p{quantile * 100:g}".replace(".", "_")


def dated_events(events: DataFrame, zone: str = UTC) -> DataFrame:
    """Return the valid events with ``event_date`` added.

    Stored rows are validated on read because older writers did not validate them.
    """
    return with_event_date(valid_events(ensure_event_time(events)), zone)


def report_input(events: DataFrame, zone: str = UTC) -> DataFrame:
    """Return the events eligible for a report: valid, dated and with a device type."""
    return dated_events(events, zone).filter(col("device_type").isNotNull())


def finite_report_input(events: DataFrame, zone: str = UTC) -> DataFrame:
    """Return the report input without NaN and infinite durations, which cannot be binned."""
    return report_input(events, zone).filter(measures.is_finite(col("event_duration")))


def duration_moments() -> list[Column]:
    """Return the ``event_rows``, ``mean_duration`` and ``std_duration`` aggregates.

    Duplicate rows are included.
    """
    duration = col("event_duration")
    return [
        count(duration).alias("event_rows"),
        measures.mean(duration).alias("mean_duration"),
        measures.sample_stddev(duration).alias("std_duration"),
    ]


def daily_moments(df: DataFrame) -> DataFrame:
    """Return each group's count, mean and stddev. Reads no ids and shuffles only partial sums."""
    return df.groupBy(*DAY_AND_TYPE).agg(*duration_moments())


def daily_volume(df: DataFrame, output_column: str = "events_per_day") -> DataFrame:
    """Return the exact number of distinct event ids in each group."""
    return df.groupBy(*DAY_AND_TYPE).agg(
        count_distinct("event_id").alias(output_column)
    )


def daily_statistics(df: DataFrame) -> DataFrame:
    """Compute :func:`daily_moments` and :func:`daily_volume` in a single scan."""
    event_rows, mean, stddev = duration_moments()
    volume = count_distinct("event_id").alias("events_per_day")
    return df.groupBy(*DAY_AND_TYPE).agg(event_rows, volume, mean, stddev)


def filter_min_volume(
    groups: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the groups with at least ``rules.min_events`` distinct events."""
    return groups.filter(col("events_per_day") >= rules.min_events)


def qualified_moments(df: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Return the moments of groups that meet the volume threshold, without shuffling ids."""
    has_min_events = has_min_distinct("event_id", rules.min_events).alias("passes")
    groups = df.groupBy(*DAY_AND_TYPE).agg(*duration_moments(), has_min_events)
    return groups.filter("passes").drop("passes")


def attach_daily_stats(df: DataFrame, statistics: DataFrame) -> DataFrame:
    """Join each row to its group's statistics, dropping unmatched rows."""
    return Lookup.of(statistics, DAY_AND_TYPE, sizes="event_rows").attach(df)


def is_inlier(sigmas: float) -> Column:
    """Return whether the duration is within ``sigmas`` standard deviations of the group mean.

    Requires the group statistics on each row. Evaluates to null for a single-row group.
    """
    return measures.within_sigmas(
        col("event_duration"), col("mean_duration"), col("std_duration"), sigmas
    )


def trim_outliers(
    rows_with_stats: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Drop high and low outliers, and single-row groups, whose standard deviation is undefined."""
    return rows_with_stats.filter(is_inlier(rules.sigmas))


def daily_percentile(df: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Return each group's exact duration percentile, at rank ``ceil(percentile * row_count)``."""
    ranks = {rules.percentile_column: partial(measures.nearest_rank, rules.percentile)}
    return values_at_ranks(df, DAY_AND_TYPE, col("event_duration"), ranks).drop(
        GROUP_ROWS
    )


def volumes_before_and_after_trim(
    rows_with_stats: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Count each group's distinct events before and after trimming, shuffling the ids once."""
    per_id = rows_with_stats.groupBy(*DAY_AND_TYPE, "event_id").agg(
        bool_or(is_inlier(rules.sigmas)).alias("survives")
    )
    return per_id.groupBy(*DAY_AND_TYPE).agg(
        count("event_id").alias("events_per_day"),
        count(when(col("survives"), col("event_id"))).alias("events_after_filter"),
    )


def attach_daily_volume(percentiles: DataFrame, volumes: DataFrame) -> DataFrame:
    """Join each group's counts to its percentile. Both sides have one row per group."""
    return percentiles.join(volumes, list(DAY_AND_TYPE))


def trimmed_groups(
    df: DataFrame, moments: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the percentile and both counts per group in ``moments``, before the volume filter."""
    rows_with_stats = attach_daily_stats(df, moments)
    percentiles = daily_percentile(trim_outliers(rows_with_stats, rules), rules)
    return attach_daily_volume(
        percentiles, volumes_before_and_after_trim(rows_with_stats, rules)
    )


def report_projection(
    groups: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Select the report's columns in their published order."""
    return groups.select(
        *DAY_AND_TYPE, rules.percentile_column, "events_per_day", "events_after_filter"
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Order the report by day, then device type."""
    return report.orderBy(*DAY_AND_TYPE)


def daily_report(events: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Return the outlier-trimmed duration percentile per device type and day with enough events.

    Trimming is applied once, using a mean and standard deviation that include the outliers.
    Duplicate rows and rows with a null id contribute to the statistics and the percentile, but
    not to the two distinct counts.
    """
    df = report_input(events, rules.zone).select(*REPORT_COLUMNS)
    # The input is scanned several times, so materialize it if its timestamps need parsing.
    return build_report_from_rows(
        df if "event_time" in events.columns else materialize(df), rules
    )


def build_report_from_rows(
    df: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Build :func:`daily_report` from the ``REPORT_COLUMNS`` of :func:`report_input`."""
    # Row count is an upper bound on distinct ids, so small groups can be pruned from the lookup.
    candidates = daily_moments(df).filter(col("event_rows") >= rules.min_events)
    return report_projection(
        filter_min_volume(trimmed_groups(df, candidates, rules), rules), rules
    )


def local_daily_report(events: DataFrame, rules: ReportRules) -> DataFrame:
    """Return the report with ``day_hours``, which explains volume changes on DST transitions."""
    hours = day_hours(col("event_date"), rules.zone)
    return daily_report(events, rules).withColumn("day_hours", hours)


def flag_outliers(events: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Return each event with its group statistics and a ``verdict``: kept, high, low or single."""
    df = report_input(events, rules.zone)
    outlier_label = (
        when(col("event_rows") == 1, "single")
        .when(is_inlier(rules.sigmas), "kept")
        .when(col("event_duration") > col("mean_duration"), "high")
        .otherwise("low")
    )
    return attach_daily_stats(df, daily_moments(df)).select(
        "event_id",
        "device_id",
        "device_type",
        "event_time",
        "event_date",
        "event_duration",
        "mean_duration",
        "std_duration",
        outlier_label.alias("verdict"),
    )


def count_exclusions(
    events: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Count rows by the first reason that excludes them from the percentile, or as ``used``."""
    qualified_groups = qualified_moments(report_input(events, rules.zone), rules)
    df = with_event_date(ensure_event_time(events), rules.zone)
    outcome = (
        when(~has_time(), "no_time")
        .when(~is_clean(), "bad_duration")
        .when(col("device_type").isNull(), "no_type")
        .when(col("event_rows").isNull(), "low_volume")
        .when(is_inlier(rules.sigmas), "used")
        .otherwise("outlier")
    )
    return (
        Lookup.of(qualified_groups, DAY_AND_TYPE)
        .attach(df, "left")
        .groupBy(*DAY_AND_TYPE, outcome.alias("outcome"))
        .agg(count("*").alias("event_rows"))
    )
