"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pulsemill.session import build_session
from tests.builders import LOW_LIMITS_CONF, settings
from tests.odd_tables import write_empty_tables, write_edge_case_tables

# On tables this small, full JIT optimisation costs more time than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with a half-hour offset and DST, which must not affect results."""
    options = {
        "spark.master": "local[*]",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", options)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the tables.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the medium-sized dataset."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to the largest dataset."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def damaged_dir() -> str:
    """Return the path to the dataset with scattered nulls and duplicate rows."""
    return _get_test_data_dir("odd")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables and return their directory."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Run a test against both the regular and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def root(tmp_path: Path) -> str:
    """Return an empty directory for job output."""
    return str(tmp_path)


@pytest.fixture(scope="module")
def few_state_stores(spark: SparkSession) -> Iterator[None]:
    """Use fewer shuffle partitions for speed, as each micro-batch commits one state store per partition."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the thresholds so that small inputs trigger the hot-key and large-lookup code paths."""
    with settings(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    """Run a test with default and lowered thresholds to cover both sets of code paths."""
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")
