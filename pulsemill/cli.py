"""Command-line interface with one subcommand per job."""

import logging
import signal
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs import metrics, upkeep
from pulsemill.jobs.flow import run_pipeline
from pulsemill.jobs.publish import check_delivery, publish_events, start_publishing
from pulsemill.jobs.report import run_daily_report
from pulsemill.jobs.validate import run_validation
from pulsemill.operators import windows
from pulsemill.operators.offsets import EVENTS_SINK, METRICS_SINK
from pulsemill.operators.report import DEFAULT_RULES, ReportRules
from pulsemill.operators.salvage import salvage_events
from pulsemill.plans.catalog import all_queries
from pulsemill.session import build_session
from pulsemill.sources.checkpoints import read_commit_log
from pulsemill.sources.object_store import ObjectStore
from pulsemill.sources.synthetic import Fleet
from pulsemill.sources.tables import read_table, write_table
from pulsemill.sources.topics import (
    DEFAULT_SERVERS,
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from pulsemill.streaming import alerts, refresh, upserts, views
from pulsemill.streaming.ingest import (
    EVENTS_FOLDER,
    METRICS_FOLDER,
    REPORT_FOLDER,
    IngestJob,
)
from pulsemill.streaming.metrics import start_metrics_takeover
from pulsemill.streaming.running import await_query
from pulsemill.streaming.sinks import TRIGGER_INTERVAL, Sink
from pulsemill.streaming.subscriptions import start_takeover
from pulsemill.workspace import temporary_steps

_VIEWS: dict[str, views.View] = {
    "corrected_metrics": views.CORRECTED_METRICS,
    "deduplicated_averages": views.DEDUPLICATED_AVERAGES,
    "sliding_averages": views.SLIDING_AVERAGES,
    "window_percentiles": views.WINDOW_PERCENTILES,
    "device_sessions": views.DEVICE_SESSIONS,
    "partition_totals": views.PARTITION_TOTALS,
    "ingest_rates": views.INGEST_RATES,
    "daily_statistics": views.DAILY_STATISTICS,
    "latest_readings": views.LATEST_READINGS,
    "silences": views.SILENCES,
}
# Jobs that need the stored events, as (start the query, read its output table) function pairs.
_STREAM_STATIC_JOBS = {
    "outlier_alerts": (alerts.start_outlier_alerts, alerts.read_outlier_alerts),
    "anomaly_scores": (alerts.start_anomaly_scores, alerts.read_anomaly_scores),
    "upserted_events": (upserts.start_event_upserts, upserts.read_upserted_events),
    "refreshed_report": (refresh.start_report_refresh, refresh.read_refreshed_report),
}
_RECOVERY_JOBS = {EVENTS_SINK: start_takeover, METRICS_SINK: start_metrics_takeover}
_REWRITE_JOBS = {
    "backfill": metrics.backfill_metrics,
    "compact": upkeep.compact_table,
    "copy": upkeep.copy_table,
    "deduplicate": upkeep.deduplicate_table,
    "repair": upkeep.repair_table,
    "sample": upkeep.sample_table,
    "sketch": upkeep.sketch_table,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show the first rows of its result, if it returns one."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pulsemill").setLevel(logging.INFO)
    spark = build_session(f"pulsemill {options.command}", dict(options.conf))
    # PySpark's SIGINT handler calls into the JVM, which breaks any call already in progress.
    signal.signal(signal.SIGINT, signal.default_int_handler)
    if store := ObjectStore.from_environment():
        store.connect(spark)
        options.root = options.root or store.root
    try:
        with temporary_steps():
            if (result := options.run(spark, options)) is not None:
                result.show(truncate=False)
    except KeyboardInterrupt:
        raise SystemExit("Interrupted. A stream resumes from its checkpoint.") from None


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Stream messages into the event table and the window metrics."""
    ingest = IngestJob(
        _root(options),
        options.every,
        options.window,
        options.lateness,
        options.by_day,
        options.keep_rejects,
    )
    ingest.run(_build_topic(options).stream(spark))


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Write the daily percentile report as one CSV file."""
    output = options.output or f"{_root(options)}/{REPORT_FOLDER}"
    run_daily_report(
        spark, _events(options), output, _build_report_rules(options), options.day
    )


def _run_validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Check that a table, by default the window metrics, is fully readable."""
    return run_validation(spark, options.table or f"{_root(options)}/{METRICS_FOLDER}")


def _run_pipeline(spark: SparkSession, options: Namespace) -> None:
    """Ingest the available messages, validate the metrics and write the report."""
    run_pipeline(
        spark, _build_topic(options), _root(options), _build_report_rules(options)
    )


def _run_publish(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Publish an event table to the topic."""
    events = read_table(spark, _events(options))
    if options.check:
        options.starting = "earliest"
        return check_delivery(
            events, _build_topic(options), f"{_root(options)}/delivery_check"
        )
    return publish_events(events, _build_topic(options))


def _run_generate(spark: SparkSession, options: Namespace) -> None:
    """Publish synthetic events as a fixed-size batch or a continuous stream."""
    fleet = Fleet(
        devices=options.devices, events_per_second=options.rate, seed=options.seed
    )
    if options.rows is None:
        query = start_publishing(
            fleet.stream(spark), _build_topic(options), _root(options), "1 second"
        )
        await_query(query, continuous=True)
    else:
        # End the batch now. Future timestamps would advance the watermark past live device events.
        start = datetime.now(timezone.utc) - timedelta(
            seconds=options.rows / options.rate
        )
        publish_events(fleet.table(spark, options.rows, start), _build_topic(options))


def _run_view(spark: SparkSession, options: Namespace) -> DataFrame:
    """Maintain a materialized view of the message stream."""
    view = _VIEWS[options.name]
    sink = Sink.under(_root(options), options.name, options.every)
    await_query(
        view.start(_build_topic(options).stream(spark), sink), sink.is_continuous
    )
    return view.read(spark, sink)


def _run_stream_static_job(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a job that combines the message stream with a static table of stored events."""
    messages = _build_topic(options).stream(spark)
    history = read_table(spark, options.events)
    sink = Sink.under(_root(options), options.name, options.every)
    start_query, read_output = _STREAM_STATIC_JOBS[options.name]
    await_query(start_query(messages, history, sink), sink.is_continuous)
    return read_output(spark, sink)


def _run_commit_log(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export the batches recorded in a Kafka ingest job's checkpoints as a table."""
    ingest = IngestJob(_root(options))
    checkpoints = {
        EVENTS_SINK: ingest.events.checkpoint,
        METRICS_SINK: ingest.metrics.checkpoint,
    }
    commit_log = read_commit_log(spark, checkpoints)
    return write_table(commit_log, options.output, inputs=list(checkpoints.values()))


def _run_recovery(spark: SparkSession, options: Namespace) -> None:
    """Write the events or window metrics that a stopped run left pending."""
    sink = Sink.under(_root(options), f"pending_{options.sink}", options.every)
    commit_log = read_table(spark, options.commit_log)
    await_query(
        _RECOVERY_JOBS[options.sink](_build_topic(options), commit_log, sink),
        sink.is_continuous,
    )


def _run_quarantine_repair(spark: SparkSession, options: Namespace) -> DataFrame:
    """Repair quarantined events where possible and write them out for republishing."""
    quarantine_path = IngestJob(_root(options)).quarantine.path
    repaired = salvage_events(read_table(spark, quarantine_path))
    return write_table(repaired, options.output, inputs=[quarantine_path])


def _run_late_correction(spark: SparkSession, options: Namespace) -> DataFrame:
    """Correct the window averages for late-arriving events."""
    return metrics.correct_late_windows(
        _build_topic(options).read(spark), options.output
    )


def _run_rewrite(spark: SparkSession, options: Namespace) -> DataFrame:
    """Derive a new table from the event table."""
    return _REWRITE_JOBS[options.name](spark, _events(options), options.output)


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge the event table with the new events from an export and write the result."""
    return upkeep.merge_export(spark, _events(options), options.export, options.output)


def _run_expire(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace old events with hourly summaries."""
    return upkeep.expire_events(
        spark,
        _events(options),
        options.output,
        options.before,
        options.earlier_summaries,
    )


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query on a folder of tables."""
    result = all_queries()[options.name](spark, options.tables)
    if options.output:
        return write_table(result, options.output, inputs=[options.tables])
    return result


def _root(options: Namespace) -> str:
    if not options.root:
        raise SystemExit("Pass --root, or name a bucket in PULSEMILL_STORE_BUCKET.")
    return options.root


def _events(options: Namespace) -> str:
    return options.events or f"{_root(options)}/{EVENTS_FOLDER}"


def _build_report_rules(options: Namespace) -> ReportRules:
    return ReportRules(
        options.percentile, options.sigmas, options.min_events, options.zone
    )


def _build_topic(options: Namespace) -> Topic:
    if options.topic_folder:
        return FolderTopic(options.topic_folder, options.batch_size)
    return KafkaTopic(
        options.servers,
        options.topic,
        options.starting,
        options.batch_size,
        options.partitions,
        dict(options.kafka_option),
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="pulsemill", description="Device telemetry on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in (_add_session_options, *option_groups):
            add_options(subparser)
        return subparser

    ingest = add_command(
        "ingest", _run_ingest, _add_topic_options, _add_trigger_options
    )
    ingest.add_argument("--window", default=windows.WINDOW, help="default: %(default)s")
    ingest.add_argument(
        "--lateness", default=windows.WATERMARK_DELAY, help="default: %(default)s"
    )
    ingest.add_argument(
        "--by-day", action="store_true", help="one event folder per UTC day"
    )
    ingest.add_argument(
        "--keep-rejects", action="store_true", help="quarantine bad messages"
    )

    report = add_command("report", _run_report, _add_events_option, _add_rule_options)
    report.add_argument("--output", help=f"default: ROOT/{REPORT_FOLDER}")
    report.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        default=[],
        help="default: all days",
    )

    validate = add_command("validate", _run_validate)
    validate.add_argument("--table", help=f"default: ROOT/{METRICS_FOLDER}")

    add_command("flow", _run_pipeline, _add_topic_options, _add_rule_options)

    publish = add_command(
        "publish", _run_publish, _add_events_option, _add_topic_options
    )
    publish.add_argument(
        "--check", action="store_true", help="ingest again and count losses"
    )

    generate = add_command("generate", _run_generate, _add_topic_options)
    generate.add_argument("--rows", type=int, help="default: until stopped")
    generate.add_argument(
        "--rate", type=int, default=Fleet.events_per_second, help="per second"
    )
    generate.add_argument("--devices", type=int, default=Fleet.devices)
    generate.add_argument("--seed", type=int, default=Fleet.seed)

    view = add_command("view", _run_view, _add_topic_options, _add_trigger_options)
    view.add_argument("name", choices=_VIEWS)

    follow = add_command(
        "follow", _run_stream_static_job, _add_topic_options, _add_trigger_options
    )
    follow.add_argument("name", choices=_STREAM_STATIC_JOBS)
    follow.add_argument(
        "--events", required=True, help="earlier events; the table must not grow"
    )

    add_command("commit-log", _run_commit_log, _add_output_option)

    take_over = add_command(
        "take-over", _run_recovery, _add_topic_options, _add_trigger_options
    )
    take_over.add_argument(
        "--commit-log", required=True, help="the stopped run's batches"
    )
    take_over.add_argument("--sink", choices=_RECOVERY_JOBS, default=EVENTS_SINK)

    add_command("salvage", _run_quarantine_repair, _add_output_option)

    add_command("correct", _run_late_correction, _add_topic_options, _add_output_option)

    rewrite = add_command(
        "rewrite", _run_rewrite, _add_events_option, _add_output_option
    )
    rewrite.add_argument("name", choices=_REWRITE_JOBS)

    merge = add_command("merge", _merge, _add_events_option, _add_output_option)
    merge.add_argument(
        "--export", required=True, help="a table of the six payload fields"
    )

    expire = add_command("expire", _run_expire, _add_events_option, _add_output_option)
    expire.add_argument(
        "--before", required=True, type=datetime.fromisoformat, help="ISO-8601"
    )
    expire.add_argument("--earlier-summaries", help="the summaries of the previous run")

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "--tables", required=True, help="the folder that holds the tables"
    )
    query.add_argument("--output", help="also write the result there as Parquet")
    return parser


def _add_session_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--root", help="the deployment's folder; default: the configured bucket"
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")


def _add_topic_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--servers", default=DEFAULT_SERVERS, help="default: %(default)s"
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC, help="default: %(default)s")
    parser.add_argument(
        "--starting", default="latest", help="latest, earliest or JSON offsets"
    )
    parser.add_argument(
        "--partitions", type=int, default=0, help="how many the topic has"
    )
    parser.add_argument(
        "--batch-size", type=int, help="most messages, or files, per batch"
    )
    parser.add_argument(
        "--topic-folder", help="a folder, read whole, to use instead of Kafka"
    )
    _add_key_value_option(parser, "--kafka-option", "a connector option")


def _add_trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", default=TRIGGER_INTERVAL, help="default: %(default)s"
    )
    parser.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="catch up, then stop",
    )


def _add_rule_options(parser: ArgumentParser) -> None:
    parser.add_argument("--percentile", type=float, default=DEFAULT_RULES.percentile)
    parser.add_argument("--sigmas", type=float, default=DEFAULT_RULES.sigmas)
    parser.add_argument("--min-events", type=int, default=DEFAULT_RULES.min_events)
    parser.add_argument("--zone", default=DEFAULT_RULES.zone)


def _add_events_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--events", help=f"the event table; default: ROOT/{EVENTS_FOLDER}"
    )


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="where to write")


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value
