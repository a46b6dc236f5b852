"""The daily report and related analyses of stored events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.report import run_daily_report
from pulsemill.jobs.upkeep import sketch_table
from pulsemill.operators import alignment, drift, durations, report, trims, volumes
from pulsemill.plans import tables
from pulsemill.workspace import new_folder_path


def daily_p95_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily report: trimmed p95 duration per type and day meeting the volume threshold."""
    events_path = tables.path(data_dir, "stored_events")
    return run_daily_report(spark, events_path, new_folder_path(spark, "report"))


def daily_p95_report_from_text_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily report on an export whose event times are only raw timestamp strings."""
    export_path = tables.path(data_dir, "exported_events")
    return run_daily_report(spark, export_path, new_folder_path(spark, "report"))


def daily_p95_local_days(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Compute the daily report using calendar days in the given time zone."""
    rules = report.ReportRules(zone=zone)
    return report.local_daily_report(tables.stored_events(spark, data_dir), rules)


def daily_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute untrimmed daily row count, volume, mean and stddev per type, including null types."""
    return report.daily_statistics(
        report.dated_events(tables.stored_events(spark, data_dir))
    )


def flag_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach daily statistics to each event and flag whether outlier trimming retains it."""
    return report.flag_outliers(tables.stored_events(spark, data_dir))


def report_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows included in the report's percentile and those excluded, by reason."""
    return report.count_exclusions(tables.stored_events(spark, data_dir))


def daily_exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trimmed percentiles per report group, from the median to the maximum."""
    return trims.trimmed_quantiles(tables.stored_events(spark, data_dir))


def daily_p95_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reported percentile with a 95% confidence interval to show sampling error."""
    return trims.percentile_confidence(tables.stored_events(spark, data_dir))


def robust_daily_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily percentile after trimming outliers by median absolute deviation."""
    return trims.robust_percentile(tables.stored_events(spark, data_dir))


def trim_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outlier counts and percentiles at thresholds of two to five standard deviations."""
    return trims.trim_sensitivity(tables.stored_events(spark, data_dir))


def iterative_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply sigma clipping until convergence so that extreme outliers cannot mask smaller ones."""
    return trims.sigma_clip(tables.stored_events(spark, data_dir))


def slowest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five devices with the highest p95 duration per device type and day."""
    return durations.slowest_devices(tables.stored_events(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log2 histogram of durations per device type and day, for heat maps."""
    return durations.log2_histogram(tables.stored_events(spark, data_dir))


def duration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in each device type's duration distribution."""
    return drift.daily_drift(tables.stored_events(spark, data_dir))


def rolling_week_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device type's p95 duration over the trailing seven days."""
    return durations.rolling_percentile(tables.stored_events(spark, data_dir))


def type_qualification(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 31),
    last_day: date = date(2025, 4, 2),
) -> DataFrame:
    """Report how often each type meets the volume threshold, and if it does throughout a period."""
    return volumes.type_qualification(
        tables.stored_events(spark, data_dir), first_day, last_day
    )


def heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that send at least 1% of a day's events and can dominate its statistics."""
    return volumes.heavy_devices(tables.stored_events(spark, data_dir))


def value_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up measurements by hour and by day for longer-range dashboards."""
    return volumes.value_rollups(tables.stored_events(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and total distinct events and devices per type from stored daily sketches."""
    events_path = tables.path(data_dir, "stored_events")
    return sketch_table(spark, events_path, new_folder_path(spark, "sketches"))


def motion_event_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each motion event to its device's latest temperature and humidity readings."""
    events = tables.stored_events(spark, data_dir)
    reading_types = {"temperature": "thermo_probe", "humidity": "hygro_probe"}
    return alignment.with_last_readings(events, "presence_beam", reading_types)


def resample_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's readings to one-minute intervals, filling gaps up to five minutes."""
    return alignment.resample(tables.stored_events(spark, data_dir))
