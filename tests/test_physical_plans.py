"""Test the physical plan properties that determine how the main queries perform at scale."""

import re

import pytest

from pulsemill.operators import offsets, upkeep
from pulsemill.operators.events import clean_events, filter_by_dates, with_event_date
from pulsemill.operators.report import daily_report, flag_outliers
from pulsemill.operators.windows import window_average
from pulsemill.plans import tables
from pulsemill.sources.tables import write_table
from tests.builders import timestamp_at, event, events, settings
from tests.comparison import assert_rows_equal


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield explain


def test_report_pushes_down_filters_and_scans_event_ids_once(spark, data_dir, plan_of):
    plan = plan_of(daily_report(tables.stored_events(spark, data_dir)))
    scans = [line for line in plan.splitlines() if "stored_events" in line]
    assert len(scans) == 2 and sum("event_id" in scan for scan in scans) == 1
    for scan in scans:
        assert (
            "GreaterThan(event_duration,0.0)" in scan
            and "IsNotNull(device_type)" in scan
        )
        assert not re.search("device_id|event_timestamp|value", scan)
    assert not re.search("Window|Expand|Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("layout", "pruning"),
    [
        (["event_date"], r"PartitionFilters: \[[^]]*2024-01-02"),
        ([], r"PushedFilters: \[[^]]*LessThan\(event_time"),
    ],
)
def test_date_filter_uses_partition_pruning_or_predicate_pushdown(
    spark, root, plan_of, layout, pruning
):
    events_df = events(
        spark, [event(event_time=timestamp_at(days=day)) for day in range(3)]
    )
    dated_df = with_event_date(events_df).select(*events_df.columns, *layout)
    filtered_df = filter_by_dates(
        write_table(dated_df, root, partition_by=layout), [timestamp_at(days=1).date()]
    )
    assert re.search(pruning, plan_of(filtered_df))
    assert_rows_equal(filtered_df.select("event_time"), [(timestamp_at(days=1),)])


def test_date_filter_is_pushed_down_for_many_non_contiguous_dates(spark, root, plan_of):
    events_df = events(
        spark, [event(event_time=timestamp_at(days=day)) for day in range(700)]
    )
    filtered_df = filter_by_dates(
        write_table(events_df, root),
        [timestamp_at(days=day).date() for day in range(0, 600, 3)],
    )
    assert re.search(
        r"PushedFilters: \[[^]]*LessThan\(event_time", plan_of(filtered_df)
    )
    assert_rows_equal(
        filtered_df.select("event_time"),
        [(timestamp_at(days=day),) for day in range(0, 600, 3)],
    )


def test_parsing_does_not_shuffle_at_any_input_size(
    spark, data_dir, large_dir, plan_of
):
    for input_dir in (data_dir, large_dir):
        assert "Exchange" not in plan_of(
            clean_events(tables.messages(spark, input_dir))
        )


def test_flag_outliers_uses_broadcast_join_without_shuffling_events(
    spark, data_dir, plan_of
):
    plan = plan_of(flag_outliers(tables.stored_events(spark, data_dir)))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_statistics_above_broadcast_limit_use_salted_join(
    spark, data_dir, plan_of, tight_limits
):
    plan = plan_of(flag_outliers(tables.stored_events(spark, data_dir)))
    assert "Broadcast" not in plan and "_salt" in plan


def test_cleaning_filters_do_not_reparse_payloads(spark, data_dir, plan_of):
    plan = plan_of(window_average(clean_events(tables.messages(spark, data_dir))))
    parsing_lines = [
        line for line in plan.splitlines() if re.search("from_json|RLIKE", line)
    ]
    assert len(parsing_lines) == 3 and all("Generate" in line for line in parsing_lines)
    assert (
        plan.count("Exchange") == 1 and "partial_avg" in plan and "Python" not in plan
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(upkeep.deduplicate(tables.stored_events(spark, data_dir)))
    assert "partial_max" in plan and "Window" not in plan


def test_sink_coverage_prunes_payload_column_and_avoids_range_join(
    spark, data_dir, plan_of
):
    messages_df = tables.messages(spark, data_dir)
    commits_df = tables.sink_batches(spark, data_dir)
    plan = plan_of(offsets.sink_coverage(messages_df, commits_df))
    assert not re.search("value:binary|Cartesian|NestedLoop", plan)
