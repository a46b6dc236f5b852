"""Tests that skew-aware joins, rankings and running aggregates match plain Python results."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from pulsemill.skew import limits
from pulsemill.skew.groups import SLICE, Groups
from pulsemill.skew.histograms import describe_groups
from pulsemill.skew.lookup import Lookup
from pulsemill.skew.ordered import (
    Running,
    top_n_per_group,
    with_preceding_aggregates,
    with_preceding_aggregates_in_groups,
)
from pulsemill.skew.quantiles import exact_quantile
from tests import brute_force
from tests.builders import INFINITY, NAN, LOW_LIMITS_CONF, settings, table
from tests.comparison import assert_rows_equal, collect_rows
from tests.costs import counted_work


def create_keyed_numbers_df(spark, groups):
    rows = [(key, number) for key, numbers in groups.items() for number in numbers]
    Random(0).shuffle(rows)
    return table(spark, "key string, number double", rows)


def test_lookup_joins_match_null_keys_and_preserve_duplicates(spark, any_limits):
    keys = ["hot"] * 50 + ["cold", "unknown", None, None]
    df = table(spark, "key string", [(key,) for key in keys])
    labels = {"hot": 1, "cold": 2, None: 3, "unused": 4}
    lookup = Lookup.of(table(spark, "key string, label long", labels.items()), ["key"])

    assert_rows_equal(
        lookup.attach(df), [(key, labels[key]) for key in keys if key in labels]
    )
    assert_rows_equal(
        lookup.attach(df, "left"), [(key, labels.get(key)) for key in keys]
    )
    assert_rows_equal(lookup.keep(df), [(key,) for key in keys if key in labels])
    assert_rows_equal(lookup.exclude(df), [("unknown",)])
    assert_rows_equal(lookup.found_in(df).table, [("hot",), ("cold",), (None,)])


def test_found_in_deduplicates_keys_and_shuffles_them_once(spark, tight_limits):
    def create_keys_df(start):
        numbers = [*range(start, start + 100), *[-1, None] * 50]
        return table(spark, "key long", [(number,) for number in numbers])

    lookup = Lookup(create_keys_df(0), ["key"])
    with counted_work(spark) as task_metrics:
        matched = lookup.found_in(create_keys_df(99))
    assert_rows_equal(matched.table, [(99,), (-1,), (None,)])
    assert 200 < task_metrics.rows_shuffled < 230


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark):
    small, large = (
        Lookup(table(spark, "key string", [("x" * n,)]), ["key"]) for n in (5, 5000)
    )
    with settings(spark, {limits.BROADCAST_BYTES_KEY: "1000"}):
        assert small.is_broadcast and not large.is_broadcast


def test_shuffle_join_spreads_identical_hot_key_rows_across_partitions(
    spark, tight_limits
):
    df = spark.range(0, 6400, numPartitions=64).select((col("id") * 0).alias("key"))
    joined_df = Lookup.of(spark.range(5).toDF("key"), ["key"]).attach(df)
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 6400 / 3


def test_skewed_group_is_split_even_if_rows_are_identical(spark):
    df = spark.range(0, 1600, numPartitions=16).selectExpr(
        "id * 0 AS key", "id * 0 AS time"
    )
    with settings(spark, {**LOW_LIMITS_CONF, limits.BROADCAST_BYTES_KEY: "1000"}):
        slice_counts_df = (
            Groups.measure(df, ["key"]).in_slices(["time"]).groupBy(SLICE).count()
        )
    assert max(size for _, size in collect_rows(slice_counts_df)) <= 400


def test_many_equal_sized_groups_are_not_split(spark, tight_limits):
    df = spark.range(limits.get_shuffle_partitions(spark) * 200).selectExpr(
        "id DIV 100 AS key"
    )
    assert Groups.measure(df, ["key"]).large is None


@pytest.mark.parametrize("method", ["given slices", "measured slices"])
def test_running_totals_carry_across_slices(spark, tight_limits, method):
    rng = Random(1)
    sizes = {"hot": 300, None: 120, "small": 5, "single": 1}
    groups = {
        key: sorted(rng.uniform(-99, 99) for _ in range(n)) for key, n in sizes.items()
    }
    df = create_keyed_numbers_df(spark, groups)
    number_col = col("number")
    aggregates = {
        "sum": Running(F.sum, number_col),
        "previous": Running(F.max, number_col),
    }
    if method == "given slices":
        slice_exprs = [floor(number_col / 50), floor(number_col / 5)]
        result_df = with_preceding_aggregates(
            df, ["key"], ["number"], slice_exprs, aggregates
        )
    else:
        result_df = with_preceding_aggregates_in_groups(
            Groups.measure(df, ["key"]), ["number"], aggregates
        )
    expected = [
        (key, *row)
        for key, numbers in groups.items()
        for row in zip(numbers, [None, *accumulate(numbers)], [None, *numbers])
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("count", [3, 1001])
def test_top_n_per_group(spark, count):
    groups = {"hot": [float(n) for n in range(4000)], None: [0.0, 1.0]}
    ranked_df = top_n_per_group(
        create_keyed_numbers_df(spark, groups), ["key"], ["number"], count, "place"
    )
    expected = [
        (key, n, int(n) + 1) for key, numbers in groups.items() for n in numbers[:count]
    ]
    assert_rows_equal(ranked_df, expected)


@pytest.mark.parametrize("share", [0.07, 0.95])
def test_quantiles_are_exact(spark, any_limits, share):
    rng = Random(2)
    groups = {
        "signed": [rng.gauss(0, 1) for _ in range(400)] + [0.0] * 100,
        "ties": [float(rng.randrange(3)) for _ in range(500)],
        "wide": [10 ** rng.uniform(-300, 300) for _ in range(500)],
        "not finite": [-INFINITY, 1.0, INFINITY, NAN] * 125,
        "hundred": [float(n) for n in range(100)],
        None: [5.0],
    }
    measured_groups = Groups.measure(create_keyed_numbers_df(spark, groups), ["key"])
    actual = collect_rows(
        exact_quantile(measured_groups, col("number"), share, "quantile")
    )
    expected = [
        (key, len(numbers), brute_force.quantile(numbers, share))
        for key, numbers in groups.items()
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_histogram_refinement_separates_tightly_clustered_values(spark):
    clustered_values = [1 + n * 2.0**-52 for n in range(10_000)] + [1.001]
    median_df = describe_groups(
        create_keyed_numbers_df(spark, {"crowd": clustered_values}),
        ["key"],
        col("number"),
        lambda histogram: {"median": histogram.quantile(0.5)},
        "median double",
    )
    assert collect_rows(median_df) == [
        ("crowd", brute_force.quantile(clustered_values, 0.5))
    ]
