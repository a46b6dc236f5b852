"""Views of the untrimmed duration distribution that extend the daily report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
)

from pulsemill.functions.measures import power_of_two_bucket
from pulsemill.operators.report import DEFAULT_RULES, ReportRules, finite_report_input
from pulsemill.schema import DAY_AND_TYPE
from pulsemill.skew.groups import Groups
from pulsemill.skew.ordered import top_n_per_group
from pulsemill.skew.quantiles import exact_quantile
from pulsemill.skew.ranks import GROUP_ROWS

# The KLL sketch is exact up to this many rows and has a rank error of about 0.1% beyond that.
_SKETCH_SIZE = 4096


def slowest_devices(
    events: DataFrame,
    top_n: int = 5,
    min_rows: int = 20,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top devices per type and day by exact, untrimmed duration percentile."""
    percentile = rules.percentile_column
    valid = finite_report_input(events, rules.zone).filter(col("device_id").isNotNull())
    devices = Groups.measure(valid, (*DAY_AND_TYPE, "device_id"))
    per_device = exact_quantile(
        devices, col("event_duration"), rules.percentile, percentile
    )
    eligible = per_device.filter(col(GROUP_ROWS) >= min_rows)
    ranked = top_n_per_group(
        eligible, DAY_AND_TYPE, [desc(percentile), "device_id"], top_n, "place"
    )
    return ranked.select(
        *DAY_AND_TYPE,
        "place",
        "device_id",
        col(GROUP_ROWS).alias("event_rows"),
        percentile
    )


def log2_histogram(events: DataFrame) -> DataFrame:
    """Count durations per day and type in power-of-two buckets, with cumulative totals."""
    upper_bound = power_of_two_bucket(col("event_duration")).alias("upper_bound")
    buckets = finite_report_input(events).groupBy(*DAY_AND_TYPE, upper_bound)
    # The exponent range of a double limits each window partition to 1,025 buckets.
    running_window = Window.partitionBy(*DAY_AND_TYPE).orderBy("upper_bound")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = F.sum("bucket_rows").over(running_window)
    return buckets.agg(count("*").alias("bucket_rows")).withColumns(
        {
            "cumulative_rows": cumulative,
            "cumulative_share": cumulative / F.sum("bucket_rows").over(full_window),
        }
    )


def rolling_percentile(
    events: DataFrame, days: int = 7, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the untrimmed percentile over a trailing window by merging daily KLL sketches."""
    daily = finite_report_input(events, rules.zone).groupBy(*DAY_AND_TYPE)
    sketches = daily.agg(
        count("*").alias("event_rows"),
        kll_sketch_agg_double("event_duration", _SKETCH_SIZE).alias("sketch"),
    )
    percentile = kll_sketch_get_quantile_double("sketch", lit(float(rules.percentile)))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("event_date", "age").alias("event_date"), "device_type")
        .agg(
            F.min("age").alias("age"),
            count("*").alias("days_present"),
            F.sum("event_rows").alias("week_rows"),
            kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
        .filter(col("age") == 0)
        .select(
            *DAY_AND_TYPE,
            "days_present",
            "week_rows",
            percentile.alias(rules.percentile_column)
        )
    )
