"""End-to-end tests for the CLI against a shared deployment."""

from pathlib import Path

import pytest

from pulsemill.cli import main
from tests.builders import COMMIT_LOG_SCHEMA, timestamp_at, event, events, table


@pytest.fixture(scope="module")
def deployment(spark, tmp_path_factory):
    """Publish and ingest ten minutes of synthetic events, and return the deployment root."""
    root = tmp_path_factory.mktemp("deployment")
    run(f"generate --rows 3000 --topic-folder {root}/topic")
    run(
        f"ingest --root {root} --topic-folder {root}/topic --once --by-day --keep-rejects"
    )
    return root


def run(command):
    main(command.split())


def read_report_lines(report_dir):
    (csv_path,) = Path(report_dir).glob("*.csv")
    return csv_path.read_text().splitlines()


def test_validate_and_report_read_ingest_output(deployment, capsys):
    run(f"validate --root {deployment}")
    assert "window.start" in capsys.readouterr().out
    run(f"report --root {deployment} --percentile 0.5 --min-events 400")
    header, *lines = read_report_lines(deployment / "analytics" / "p95_event_duration")
    assert (
        "p50_event_duration" in header
        and len({line.split(",")[1] for line in lines}) == 3
    )


def test_flow_processes_published_events_end_to_end(deployment, root):
    run(f"publish --root {deployment} --topic-folder {root}/topic")
    run(f"flow --root {root} --topic-folder {root}/topic --min-events 400")
    assert len(read_report_lines(f"{root}/analytics/p95_event_duration")) > 3


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (
            "view ingest_rates --root {out} --topic-folder {root}/topic --once",
            "clean_events",
        ),
        ("rewrite compact --root {root} --output {out}", "distinct_ids"),
        ("rewrite deduplicate --root {root} --output {out}", "dev-0"),
        ("expire --root {root} --output {out} --before 2999-01-01", "summary"),
        ("salvage --root {root} --output {out}", "reason"),
        ("correct --topic-folder {root}/topic --output {out}", "corrected_avg"),
    ],
)
def test_commands_print_results(deployment, root, capsys, command, shown):
    run(command.format(root=deployment, out=root))
    assert shown in capsys.readouterr().out


def test_topic_replay_updates_events_without_inserts(spark, deployment, root, capsys):
    source_args = f"--events {deployment}/raw_events --topic-folder {deployment}/topic"
    run(f"follow upserted_events --root {root} {source_args} --once")
    stdout = capsys.readouterr().out
    assert "updated" in stdout and "inserted" not in stdout


def test_takeover_skips_committed_offsets(spark, deployment, root):
    table(
        spark, COMMIT_LOG_SCHEMA, [("events", 0, 0, 0, 100, timestamp_at())]
    ).write.parquet(f"{root}/log")
    run(
        f"take-over --root {root} --commit-log {root}/log --topic-folder {deployment}/topic --once"
    )
    assert spark.read.parquet(f"{root}/pending_events").count() == 2900


def test_report_filters_by_day(deployment, root):
    run(f"report --root {deployment} --output {root} --day 2001-01-01")
    assert len(read_report_lines(root)) == 1


def test_merge_adds_exported_events(spark, deployment, root):
    events(spark, [event()]).drop("event_time").write.parquet(f"{root}/export")
    run(f"merge --root {deployment} --export {root}/export --output {root}/merged")
    assert spark.read.parquet(f"{root}/merged").count() == 3001


def test_query_writes_parquet_output(spark, odd_dir, root):
    run(f"query sink_coverage --tables {odd_dir} --output {root}")
    assert spark.read.parquet(root).count() == 3


def test_missing_root_exits_with_error_message(spark, monkeypatch):
    monkeypatch.delenv("PULSEMILL_STORE_BUCKET", raising=False)
    with pytest.raises(SystemExit, match="--root"):
        run("report")
