"""Tests that the maintenance jobs preserve the expected rows and are idempotent."""

from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Observation
from pyspark.sql.functions import col, timestamp_seconds, unix_date

from pulsemill.jobs import metrics, upkeep
from pulsemill.jobs.validate import run_validation
from pulsemill.operators.sampling import sample_per_group
from pulsemill.operators.upkeep import checksums_match, with_checksum
from pulsemill.plans import tables
from pulsemill.plans.upkeep.queries import compact_event_table, sample_events_per_group
from pulsemill.sources.tables import read_table, write_table
from tests.brute_force import day_and_type, distinct, group_by_key
from tests.builders import (
    NAN,
    timestamp_at,
    event,
    events,
    events_with_durations,
    messages,
    payload,
    settings,
)
from tests.comparison import assert_rows_equal, collect_records, collect_rows
from tests.costs import counted_work


@pytest.fixture
def store(spark, root):
    def write_events(rows, name="events", without=()):
        events(spark, rows).drop(*without).write.parquet(f"{root}/{name}")
        return f"{root}/{name}"

    return write_events


def to_tuples(records):
    return [tuple(record.values()) for record in records]


def fraction_at_or_before(cutoff, rows):
    return sum(row["event_time"] <= cutoff for row in rows) / len(rows)


def test_deduplication_keeps_latest_version_and_all_null_id_rows(spark, root, store):
    expected = [
        event(event_id="time", event_time=timestamp_at(20), event_duration=None),
        event(event_id="duration", event_duration=NAN),
        event(event_id="bytes", device_id="\U0001f321"),
        *[event(event_id=None)] * 2,
    ]
    duplicates = [
        event(event_id="time"),
        event(event_id="time", event_time=None),
        event(event_id="duration", event_duration=1e9),
        event(event_id="bytes", device_id="Ｈ"),
        expected[0],
    ]
    deduplicated_df = upkeep.deduplicate_table(
        spark, store(duplicates + expected), f"{root}/once"
    )
    assert_rows_equal(deduplicated_df, to_tuples(expected))
    assert_rows_equal(
        upkeep.deduplicate_table(spark, f"{root}/once", f"{root}/twice"),
        to_tuples(expected),
    )


def test_merge_export_is_idempotent(spark, root, store):
    new_rows = [event(event_id="new"), event(event_id="new", value=None)]
    skipped_rows = [
        event(value=9.0),
        event(event_id=None),
        event(event_id="bad", event_timestamp=""),
    ]
    existing_rows = [event(event_duration=-1.0)]
    export_path = store(new_rows * 2 + skipped_rows, "export", without=["event_time"])

    first_report_df = upkeep.merge_export(
        spark, store(existing_rows), export_path, f"{root}/merged"
    )
    assert_rows_equal(first_report_df, [(timestamp_at().date(), "probe", 1, 2, 3)])
    assert_rows_equal(
        read_table(spark, f"{root}/merged"), to_tuples(existing_rows + new_rows)
    )
    second_report_df = upkeep.merge_export(
        spark, f"{root}/merged", export_path, f"{root}/again"
    )
    assert_rows_equal(second_report_df, [(timestamp_at().date(), "probe", 3, 0, 3)])


def test_repair_updates_event_time_only_when_timestamp_is_parseable(spark, root, store):
    unchanged_rows = [event(), event(event_timestamp="soon"), event(event_time=None)]
    repairable_rows = [
        {**event(), "event_time": time}
        for time in (None, timestamp_at(10, hours=-1), timestamp_at(10.000001))
    ]
    changes_df = upkeep.repair_table(
        spark, store(unchanged_rows + repairable_rows), f"{root}/repaired"
    )
    assert_rows_equal(changes_df.select("day_changed"), [(True,), (True,), (False,)])
    assert_rows_equal(
        read_table(spark, f"{root}/repaired"), to_tuples(unchanged_rows + [event()] * 3)
    )
    assert upkeep.repair_table(spark, f"{root}/repaired", f"{root}/again").isEmpty()


def test_expiry_preserves_existing_summaries(spark, root, store):
    times_and_values = [
        (timestamp_at(1), 1.0),
        (timestamp_at(2), NAN),
        (timestamp_at(hours=1), 5.0),
        (None, 7.0),
    ]
    source_path = store(
        [event(event_time=time, value=value) for time, value in times_and_values]
    )
    expected = [
        (timestamp_at(), "probe", "summary", 2, 1, 1.0),
        (timestamp_at(hours=1), "probe", "detail", 1, 1, 5.0),
        (None, "probe", "detail", 1, 1, 7.0),
    ]
    assert_rows_equal(
        upkeep.expire_events(spark, source_path, f"{root}/a", timestamp_at(hours=1)),
        expected,
    )
    rerun_df = upkeep.expire_events(
        spark,
        f"{root}/a/events",
        f"{root}/b",
        timestamp_at(hours=1),
        f"{root}/a/summaries",
    )
    assert_rows_equal(rerun_df, expected)


def test_compact_event_table(spark, odd_dir):
    stored_rows = collect_records(tables.stored_events(spark, odd_dir))
    expected = []
    for day, rows in group_by_key(
        stored_rows, lambda row: day_and_type(row)[0]
    ).items():
        times = [row["event_time"] for row in rows]
        time_range = (min(times), max(times)) if day else (None, None)
        expected.append((day, len(rows), distinct(rows, "event_id"), *time_range, 1))
    assert_rows_equal(compact_event_table(spark, odd_dir), expected)


def test_compaction_preserves_rows_partitions_by_date_and_overwrites_output(
    spark, root, store
):
    upkeep.compact_table(
        spark,
        store([event(event_time=timestamp_at(days=9))], "earlier"),
        f"{root}/copy",
    )
    rows = [
        event(),
        event(),
        event(event_time=timestamp_at(days=1)),
        event(event_time=None),
    ]
    source_path = store(rows)
    upkeep.compact_table(spark, source_path, f"{root}/copy")
    assert len(list(Path(root, "copy").glob("event_date=*/*.parquet"))) == 3
    assert_rows_equal(
        read_table(spark, f"{root}/copy/event_date=2024-01-01"), to_tuples(rows[:2])
    )
    assert_rows_equal(
        read_table(spark, f"{root}/copy").drop("event_date"), to_tuples(rows)
    )
    assert_rows_equal(read_table(spark, source_path), to_tuples(rows))


@pytest.mark.parametrize(
    "copy",
    [
        [event(device_id=None)],
        [event(device_id=None), event(device_id=None, value=2.5)],
        [event(device_id=None), event(device_id="probe", device_type=None)],
    ],
    ids=["lost repeat", "changed value", "moved null"],
)
def test_checksum_detects_corrupted_copy(spark, copy):
    assert not checksums_match(
        events(spark, [event(device_id=None)] * 2), events(spark, copy)
    )


def test_compaction_scans_source_and_output_once_each(spark, root, store):
    source_path = store(events_with_durations([1.0] * 1000))
    with counted_work(spark) as job_metrics:
        daily_stats = collect_rows(
            upkeep.compact_table(spark, source_path, f"{root}/copy")
        )
    assert daily_stats == [
        (timestamp_at().date(), 1000, 1000, timestamp_at(10), timestamp_at(10), 1)
    ]
    assert 2000 <= job_metrics.rows_read < 2010


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.distinct(),
        lambda df: df.withColumn("value", col("value") + 1),
        lambda df: df.filter(col("value") < 0),
    ],
    ids=["lost repeat", "changed value", "all lost"],
)
def test_compaction_fails_on_corrupted_write(spark, root, store, damage):
    # Simulate data corruption during the write.
    def faulty_write(df, path, **options):
        return write_table(damage(df), path, **options)

    source_path = store([event(), event(), event(event_time=None)])
    with patch.object(upkeep, "write_table", faulty_write):
        with pytest.raises(RuntimeError, match="does not hold the same rows"):
            upkeep.compact_table(spark, source_path, f"{root}/copy")


def test_double_counted_checksum_does_not_reject_valid_copy(spark):
    events_df = events(spark, events_with_durations([1.0, 2.0]))
    observations = (Observation(), Observation())
    for df, observation in zip((events_df.union(events_df), events_df), observations):
        with_checksum(df, events_df.columns, observation).collect()
    assert checksums_match(events_df, events_df, observations)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([dict.fromkeys(event())] * 2, [(None, 2, 0, None, None, 1)])],
    ids=["no rows", "only nulls"],
)
def test_compaction_handles_empty_and_all_null_tables(
    spark, root, store, rows, expected
):
    assert_rows_equal(
        upkeep.compact_table(spark, store(rows), f"{root}/copy"), expected
    )


def test_compaction_counts_files_per_partition_including_extreme_and_null_dates(
    spark, root
):
    row_counts_by_day = {-800_000: 1, 0: 5, 3_000_000: 3, None: 4}
    events_df = events(
        spark,
        events_with_durations(
            day
            for day, row_count in row_counts_by_day.items()
            for _ in range(row_count)
        ),
    )
    event_time = timestamp_seconds(col("event_duration") * 86_400)
    source_path = f"{root}/events"
    events_df.withColumn("event_time", event_time).write.parquet(source_path)
    # The second run reads a source that is already partitioned by date.
    for output_path in (f"{root}/a copy", f"{root}/event_date=2024-01-01"):
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
            daily_stats_df = upkeep.compact_table(spark, source_path, output_path)
        actual_df = daily_stats_df.select(
            unix_date("event_date"), "event_rows", "files"
        )
        assert_rows_equal(
            actual_df,
            [
                (day, row_count, (row_count + 1) // 2)
                for day, row_count in row_counts_by_day.items()
            ],
        )
        source_path = output_path


def test_sample_events_per_group(spark, any_dir):
    stored_rows = collect_records(tables.stored_events(spark, any_dir))
    sample = collect_records(sample_events_per_group(spark, any_dir))
    assert Counter(map(repr, sample)) <= Counter(map(repr, stored_rows))
    samples_by_group = group_by_key(sample, day_and_type)
    for (day, device_type), rows in group_by_key(stored_rows, day_and_type).items():
        group_sample = samples_by_group[day, device_type]
        assert len(group_sample) == min(len(rows), 200)
        if day:
            median = sorted(row["event_time"] for row in rows)[(len(rows) - 1) // 2]
            assert fraction_at_or_before(median, group_sample) == pytest.approx(
                fraction_at_or_before(median, rows), abs=0.2
            )


def test_sampling_is_deterministic_per_seed_and_samples_duplicates_independently(
    spark, store
):
    events_df = read_table(
        spark,
        store(events_with_durations([1.0] * 1000) + [event(event_id="copy")] * 1000),
    )
    sample = sorted(collect_rows(sample_per_group(events_df)))
    assert 70 < sum(row[0] == "copy" for row in sample) < 130
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert sorted(collect_rows(sample_per_group(events_df))) == sample
    assert sorted(collect_rows(sample_per_group(events_df, seed=1))) != sample


def test_sampling_is_independent_of_file_layout_and_row_order(spark, root, store):
    events_df = read_table(
        spark, store(events_with_durations([1.0] * 700) * 2 + [event()] * 300)
    )
    events_df.repartition(7).sortWithinPartitions("event_id").write.parquet(
        f"{root}/elsewhere"
    )
    repartitioned_df = read_table(spark, f"{root}/elsewhere")
    assert_rows_equal(
        sample_per_group(repartitioned_df), collect_rows(sample_per_group(events_df))
    )


def test_backfill_matches_streaming_output_schema(spark, root, store):
    source_path = store(
        [event(), event(value=4.0), event(event_time=timestamp_at(60), value=None)]
    )
    for _ in range(2):
        metrics.backfill_metrics(spark, source_path, f"{root}/metrics")
    metrics_df = read_table(spark, f"{root}/metrics")
    assert metrics_df.dtypes[0] == ("window", "struct<start:timestamp,end:timestamp>")
    assert_rows_equal(
        metrics_df,
        [
            ((timestamp_at(), timestamp_at(60)), "probe", 3.0),
            ((timestamp_at(60), timestamp_at(120)), "probe", None),
        ],
    )


def test_corrections_upsert_late_windows_and_preserve_on_time_windows(spark, root):
    messages_df = messages(
        spark,
        [
            (timestamp_at(11), payload(value=1.0)),
            (timestamp_at(999), payload(value=3.0)),
            (timestamp_at(999), payload(device_type=None)),
            (timestamp_at(11), payload(device_type="punctual", value=7.0)),
        ],
    )
    window = (timestamp_at(), timestamp_at(60))
    for _ in range(2):
        corrections_df = metrics.correct_late_windows(messages_df, root)
        assert_rows_equal(
            corrections_df,
            [(window, "probe", 1, 1, 1.0, 2.0), (window, None, 0, 1, None, 2.0)],
        )
        assert_rows_equal(
            metrics.get_corrected_metrics_table(spark, root).read(),
            [(window, "probe", 2.0), (window, None, 2.0), (window, "punctual", 7.0)],
        )


def test_subsequent_correction_inserts_new_on_time_windows(spark, root):
    arrivals = [
        (timestamp_at(11), payload()),
        (timestamp_at(71), payload(event_time=timestamp_at(70), value=5.0)),
    ]
    for count in (1, 2):
        metrics.correct_late_windows(messages(spark, arrivals[:count]), root)
    assert_rows_equal(
        metrics.get_corrected_metrics_table(spark, root).read().select("avg_value"),
        [(2.0,), (5.0,)],
    )


def test_validation_prints_untruncated_values_and_counts_only_true_nulls(
    spark, store, capsys
):
    source_path = store(
        [event(device_id="x" * 100, device_type="", value=NAN), event(value=None)]
    )
    null_counts = {
        name: count
        for name, _, _, count in collect_rows(run_validation(spark, source_path))
    }
    assert null_counts == {**dict.fromkeys(event(), 0), "value": 1}
    assert "x" * 100 in capsys.readouterr().out


def test_validation_fails_on_missing_path(spark, root):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_validation(spark, f"{root}/missing")


def test_validation_fails_on_corrupted_file(spark, store):
    source_path = store(events_with_durations([1.0] * 30))
    # Simulate a corrupted Parquet file.
    max(Path(source_path).glob("*.parquet")).write_bytes(b"no longer Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_validation(spark, source_path, preview=0)
