"""Diagnostics for the daily report's outlier trimming, and robust alternatives for comparison.

All functions use the report's groups. All except the confidence interval exclude NaN and
infinite durations.
"""

from collections.abc import Sequence
from functools import partial
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, floor, inline, sqrt

from pulsemill.functions.measures import nearest_rank
from pulsemill.operators import report
from pulsemill.operators.report import DEFAULT_RULES, ReportRules
from pulsemill.schema import DAY_AND_TYPE
from pulsemill.skew.distribution import Distribution
from pulsemill.skew.histograms import StatisticFn, describe_groups
from pulsemill.skew.ranks import GROUP_ROWS, values_at_ranks

# Scales the median absolute deviation (MAD) to the standard deviation for normally distributed data.
_MAD_TO_SIGMA = 1.4826


def trimmed_quantiles(
    events: DataFrame,
    probabilities: Sequence[float] = (0.5, 0.9, 0.95, 0.99),
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute exact duration percentiles and the maximum after the report's outlier trimming."""
    probability_by_column = {
        f"{report.percentile_label(p)}_duration": p for p in probabilities
    }
    probability_by_column["max_duration"] = 1

    def compute_stats(trimmed: Distribution) -> dict[str, float]:
        quantiles = {
            name: trimmed.quantile(p) for name, p in probability_by_column.items()
        }
        return {"surviving_rows": trimmed.size, **quantiles}

    schema = ", ".join(
        ["surviving_rows long", *(f"{name} double" for name in probability_by_column)]
    )
    return _describe_durations(
        report.trim_outliers(_qualified_rows_with_stats(events, rules), rules),
        compute_stats,
        schema,
    )


def percentile_confidence(
    events: DataFrame, confidence: float = 0.95, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the report's exact percentile with a distribution-free confidence interval.

    The number of durations below the true percentile is binomial regardless of their distribution,
    so the bounds are order statistics. A bound is null if its rank falls outside the group.
    """
    percentile = rules.percentile
    percentile_col = rules.percentile_column
    z_score = NormalDist().inv_cdf((1 + confidence) / 2)

    def rank_margin(size: Column) -> Column:
        return z_score * sqrt(percentile * size * (1 - percentile))

    ranks = {
        "lower_bound": lambda size: floor(percentile * size - rank_margin(size)),
        percentile_col: partial(nearest_rank, percentile),
        "upper_bound": lambda size: ceil(percentile * size + rank_margin(size)) + 1,
    }
    input_df = report.report_input(events, rules.zone)
    qualified = report.attach_daily_stats(
        input_df, report.qualified_moments(input_df, rules)
    )
    trimmed = report.trim_outliers(qualified, rules)
    intervals = values_at_ranks(trimmed, DAY_AND_TYPE, col("event_duration"), ranks)
    return intervals.withColumnRenamed(GROUP_ROWS, "surviving_rows")


def robust_percentile(
    events: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exact daily percentile after MAD-based trimming, which is robust to extremes."""
    mad_multiplier = rules.sigmas * _MAD_TO_SIGMA
    percentile = rules.percentile
    percentile_col = rules.percentile_column

    def compute_stats(durations: Distribution) -> dict[str, float]:
        median = durations.quantile(0.5)
        mad = durations.median_distance(median)
        trimmed = durations.within(median, mad_multiplier * mad)
        return {
            "median_duration": median,
            "median_deviation": mad,
            "surviving_rows": trimmed.size,
            "removed_rows": durations.size - trimmed.size,
            percentile_col: trimmed.quantile(percentile),
        }

    schema = (
        "median_duration double, median_deviation double, surviving_rows long, removed_rows long,"
        f" {percentile_col} double"
    )
    return _describe_durations(
        _qualified_rows_with_stats(events, rules), compute_stats, schema
    )


def sigma_clip(events: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Repeat the report's outlier trimming until convergence and summarise the result."""
    sigmas = rules.sigmas
    percentile = rules.percentile
    percentile_col = rules.percentile_column
    _validate_sigmas(sigmas)

    def compute_stats(durations: Distribution) -> dict[str, float]:
        remaining, iterations = durations, 0
        while True:
            mean, stddev = remaining.moments()
            clipped = remaining.within(mean, sigmas * stddev)
            if clipped.size == remaining.size:
                break
            remaining, iterations = clipped, iterations + 1
        return {
            "rounds": iterations,
            "removed_rows": durations.size - remaining.size,
            "surviving_rows": remaining.size,
            "mean_duration": mean,
            "std_duration": stddev,
            percentile_col: remaining.quantile(percentile),
        }

    schema = (
        "rounds int, removed_rows long, surviving_rows long, mean_duration double,"
        f" std_duration double, {percentile_col} double"
    )
    return _describe_durations(
        _qualified_rows_with_stats(events, rules), compute_stats, schema
    )


def trim_sensitivity(
    events: DataFrame,
    limits: Sequence[int] = (2, 3, 4, 5),
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute outlier counts and the exact trimmed percentile for each sigma threshold."""
    percentile = rules.percentile
    percentile_col = rules.percentile_column
    _validate_sigmas(min(limits))

    def evaluate_threshold(durations: Distribution, sigmas: int) -> dict[str, float]:
        mean, stddev = durations.moments()
        trimmed = durations.within(mean, sigmas * stddev)
        removed_low = durations.rows_below(trimmed)
        return {
            "sigmas": sigmas,
            "removed_low": removed_low,
            "removed_high": durations.size - trimmed.size - removed_low,
            "surviving_rows": trimmed.size,
            percentile_col: trimmed.quantile(percentile),
        }

    def compute_stats(durations: Distribution) -> dict[str, list]:
        return {
            "outcomes": [evaluate_threshold(durations, sigmas) for sigmas in limits]
        }

    schema = (
        "outcomes array<struct<sigmas: int, removed_low: long, removed_high: long,"
        f" surviving_rows: long, {percentile_col}: double>>"
    )
    group_stats = _describe_durations(
        _qualified_rows_with_stats(events, rules), compute_stats, schema
    )
    return group_stats.select(*DAY_AND_TYPE, inline("outcomes"))


def _validate_sigmas(sigmas: float) -> None:
    if sigmas < 1:
        raise ValueError("A trim at less than one deviation can remove every row.")


def _qualified_rows_with_stats(events: DataFrame, rules: ReportRules) -> DataFrame:
    input_df = report.finite_report_input(events, rules.zone)
    return report.attach_daily_stats(
        input_df, report.qualified_moments(input_df, rules)
    )


def _describe_durations(
    df: DataFrame, statistic_fn: StatisticFn, schema: str
) -> DataFrame:
    duration = col("event_duration")
    group_size = col("event_rows")
    return describe_groups(df, DAY_AND_TYPE, duration, statistic_fn, schema, group_size)
