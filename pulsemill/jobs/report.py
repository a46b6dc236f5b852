"""The daily report job."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemill.operators.events import filter_by_dates
from pulsemill.operators.report import (
    DEFAULT_RULES,
    ReportRules,
    daily_report,
    sort_report,
)
from pulsemill.schema import DAY_AND_TYPE
from pulsemill.sources.tables import read_table, write_csv_report
from pulsemill.workspace import materialize


def run_daily_report(
    spark: SparkSession,
    events_path: str,
    report_path: str,
    rules: ReportRules = DEFAULT_RULES,
    days: Sequence[date] = (),
    preview_rows: int = 50,
) -> DataFrame:
    """Build the daily report, show the first ``preview_rows`` rows, and write one sorted CSV file.

    The report covers all of ``events_path`` unless ``days`` is given. It is computed once and
    fully materialized before the previous file is overwritten.
    """
    events = read_table(spark, events_path)
    report = materialize(
        daily_report(
            filter_by_dates(events, days, rules.zone) if days else events, rules
        )
    )
    if preview_rows:
        report.printSchema()
        sort_report(report).show(preview_rows, truncate=False)
    write_csv_report(report, report_path, DAY_AND_TYPE, inputs=[events_path])
    return sort_report(report)
