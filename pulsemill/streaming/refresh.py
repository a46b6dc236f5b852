"""Incremental refresh of the stored daily report, recomputing only the affected days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from pulsemill.operators.events import (
    clean_events,
    collect_epoch_days,
    filter_by_epoch_days,
)
from pulsemill.operators.report import (
    REPORT_COLUMNS,
    DEFAULT_RULES,
    ReportRules,
    daily_report,
    report_input,
    build_report_from_rows,
)
from pulsemill.schema import DAY_AND_TYPE
from pulsemill.skew.lookup import Lookup
from pulsemill.sources.versioned import VersionedTable, merge_latest_by_key
from pulsemill.streaming.sinks import Sink
from pulsemill.workspace import materialize


def start_report_refresh(
    messages: DataFrame,
    history: DataFrame,
    sink: Sink,
    rules: ReportRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Initialize the report from ``history``, then recompute each group that receives new events.

    New events are stored by day alongside the report, since a later batch may affect the same day.
    They must not also be added to ``history``, or they would be double-counted. Each batch reads
    only the affected days, and reads them once.
    """
    spark = messages.sparkSession
    report_table = _get_report_table(spark, sink)
    arrivals_table = VersionedTable(
        spark, f"{sink.path}/arrivals", order=["event_date"]
    )
    if not report_table.holds(0):
        report_table.replace(
            daily_report(history, rules).withColumn("refreshed", lit(False)), 0
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_events = materialize(batch_df)
        arrivals_table.upsert(new_events, version)
        affected_groups = Lookup.of(
            new_events.select(*DAY_AND_TYPE).distinct(), DAY_AND_TYPE
        )
        days = collect_epoch_days(affected_groups.table)
        history_rows = _select_report_input(
            filter_by_epoch_days(history, days, rules.zone), rules
        )
        affected_rows = materialize(
            affected_groups.keep(
                history_rows.union(filter_by_epoch_days(arrivals_table.read(), days))
            )
        )
        report_table.upsert(
            build_report_from_rows(affected_rows, rules).withColumn(
                "refreshed", lit(True)
            ),
            version,
        )

    return sink.update(
        report_table, _select_report_input(clean_events(messages), rules), process_batch
    )


def read_refreshed_report(spark: SparkSession, sink: Sink) -> DataFrame:
    """Read the current report; ``refreshed`` flags the groups that have received new events."""
    return _get_report_table(spark, sink).read()


def _get_report_table(spark: SparkSession, sink: Sink) -> VersionedTable:
    return VersionedTable(
        spark, f"{sink.path}/report", merge_latest_by_key(DAY_AND_TYPE)
    )


def _select_report_input(events: DataFrame, rules: ReportRules) -> DataFrame:
    return report_input(events, rules.zone).select(*REPORT_COLUMNS)
