"""Day-over-day drift in the duration distribution of each device type.

The Kolmogorov-Smirnov (KS) distance is the maximum gap between the two days' empirical CDFs. A
histogram gives the exact gap at each band boundary and an upper bound within the band. Only bands
whose bound exceeds the largest boundary gap are then evaluated at every distinct duration.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    greatest,
    least,
    lit,
    zeroifnull,
)

from pulsemill.operators.report import finite_report_input
from pulsemill.schema import DAY_AND_TYPE
from pulsemill.skew.groups import Groups
from pulsemill.skew.histograms import band_of
from pulsemill.skew.lookup import Lookup
from pulsemill.skew.ordered import Running, with_preceding_aggregates_in_groups
from pulsemill.workspace import materialize

_DAY_PAIR_COLUMNS = (*DAY_AND_TYPE, "event_rows", "previous_rows")
_BAND_KEYS = (*DAY_AND_TYPE, "band")


def daily_drift(events: DataFrame) -> DataFrame:
    """Compute the exact KS ``distance`` from the previous day for each day and device type."""
    durations = finite_report_input(events).select(
        *DAY_AND_TYPE, "event_duration", band_of(col("event_duration")).alias("band")
    )
    bands = materialize(_compare_bands(durations))
    gaps = bands.select(*_DAY_PAIR_COLUMNS, "gap")
    candidates = Lookup(
        bands.filter("is_doubtful").select(*_DAY_PAIR_COLUMNS, "band", "lead_below"),
        _BAND_KEYS,
    )
    if not candidates.is_empty:
        gaps = gaps.unionByName(_cdf_gaps_within_bands(candidates, durations))
    return gaps.groupBy(*_DAY_PAIR_COLUMNS).agg(F.max("gap").alias("distance"))


def _compare_bands(durations: DataFrame) -> DataFrame:
    """Return the bands that have, or could exceed, each day pair's largest boundary ``gap``."""
    histograms = durations.groupBy(*_BAND_KEYS).agg(
        F.count("*").alias("rows"),
        F.min("event_duration").alias("least"),
        F.max("event_duration").alias("most"),
    )
    curr_count = col("now")
    prev_count = col("before")
    gap = col("gap")
    running_window = Window.partitionBy(*DAY_AND_TYPE).orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    curr_cumsum = F.sum(curr_count).over(running_window)
    prev_cumsum = F.sum(prev_count).over(running_window)
    # Within a band, the gap is largest if all rows of one day sort before those of the other.
    gap_upper_bound = greatest(
        _share_difference(curr_cumsum, prev_cumsum - prev_count),
        -_share_difference(curr_cumsum - curr_count, prev_cumsum),
    )
    return (
        _expand_to_day_pairs(histograms, col("rows"))
        .repartition(*DAY_AND_TYPE)
        .groupBy(*_BAND_KEYS)
        .agg(
            *_pair_count_aggregates(), (F.min("least") < F.max("most")).alias("varies")
        )
        .withColumn("event_rows", F.sum(curr_count).over(full_window))
        .withColumn("previous_rows", F.sum(prev_count).over(full_window))
        .filter((col("event_rows") > 0) & (col("previous_rows") > 0))
        .withColumns(
            {
                "gap": F.abs(_share_difference(curr_cumsum, prev_cumsum)),
                "lead_below": _share_difference(
                    curr_cumsum - curr_count, prev_cumsum - prev_count
                ),
                "reach": gap_upper_bound,
            }
        )
        .withColumn("widest", F.max(gap).over(full_window))
        .withColumn("is_doubtful", col("varies") & (col("reach") > col("widest")))
        .filter(col("is_doubtful") | (gap == col("widest")))
    )


def _cdf_gaps_within_bands(bands: Lookup, durations: DataFrame) -> DataFrame:
    """Compute the CDF gap at every distinct duration in ``bands``."""
    matched = bands.attach(_expand_to_day_pairs(durations, lit(1)))
    counts = matched.groupBy(*bands.table.columns, "event_duration").agg(
        *_pair_count_aggregates()
    )
    running_counts = with_preceding_aggregates_in_groups(
        Groups.measure(materialize(counts), _BAND_KEYS),
        ["event_duration"],
        {f"{day}_below": Running(F.sum, col(day)) for day in ("now", "before")},
    )
    curr_cumsum, prev_cumsum = (
        zeroifnull(f"{day}_below") + col(day) for day in ("now", "before")
    )
    gap = least(
        F.abs(col("lead_below") + _share_difference(curr_cumsum, prev_cumsum)), lit(1.0)
    )
    return running_counts.select(*_DAY_PAIR_COLUMNS, gap.alias("gap"))


def _expand_to_day_pairs(df: DataFrame, count: Column) -> DataFrame:
    """Emit each row twice, with ``count`` as ``now`` on its date and as ``before`` on the next."""
    age = col("age")
    return df.withColumn("age", explode(lit([0, 1]))).withColumns(
        {
            "event_date": date_add("event_date", age),
            "now": count * (1 - age),
            "before": count * age,
        }
    )


def _pair_count_aggregates() -> list[Column]:
    return [F.sum("now").alias("now"), F.sum("before").alias("before")]


def _share_difference(curr_count: Column, prev_count: Column) -> Column:
    """Return the current minus the previous count, each as a fraction of its day's total."""
    return curr_count / col("event_rows") - prev_count / col("previous_rows")
