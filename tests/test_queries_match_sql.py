"""Run every catalog query and compare its result with the equivalent SQL in DuckDB, if defined.

Each query runs on normal, corrupted and empty datasets, and on an edge-case dataset with low
limits that trigger skew handling.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pulsemill.plans.catalog import all_queries
from pulsemill.plans.sql import load_equivalent_sql
from tests.builders import LOW_LIMITS_CONF, settings
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
CONF_BY_DATASET = {
    "data_dir": {},
    "damaged_dir": {},
    "odd_dir": LOW_LIMITS_CONF,
    "empty_dir": {},
}


def checked_rows(spark, query, folder, options):
    session = spark.newSession()
    with settings(session, options):
        result_df = query(session, folder)
        if sql := load_equivalent_sql(query):
            return assert_matches_sql(result_df, sql, folder)
        return result_df.toArrow().num_rows


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected test cases concurrently, since a small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(5)

    def submit_case(name, tables):
        folder = request.getfixturevalue(tables)
        return pool.submit(
            checked_rows, spark, QUERIES[name], folder, CONF_BY_DATASET[tables]
        )

    yield {(case["name"], case["tables"]): submit_case(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", CONF_BY_DATASET)
def test_query_matches_equivalent_sql(runs, damaged_dir, tables, name):
    if tables == "damaged_dir" and not Path(damaged_dir).exists():
        pytest.skip("The damaged tables are optional.")
    assert runs[name, tables].result() > 0 or tables == "empty_dir"
