"""End-to-end pipeline under one output root: ingest, validate, report."""

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.report import run_daily_report
from pulsemill.jobs.validate import run_validation
from pulsemill.operators.report import DEFAULT_RULES, ReportRules
from pulsemill.sources.topics import Topic
from pulsemill.streaming.ingest import REPORT_FOLDER, IngestJob


def run_pipeline(
    spark: SparkSession, topic: Topic, root: str, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Ingest the available messages, check that the metrics are readable, and write the report."""
    ingest = IngestJob(root)
    ingest.run(topic.stream(spark))
    run_validation(spark, ingest.metrics.path)
    return run_daily_report(spark, ingest.events.path, f"{root}/{REPORT_FOLDER}", rules)
