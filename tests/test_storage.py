"""Tests for table writes, versioned tables, object store configuration and the shared workspace."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, raise_error

from pulsemill import workspace
from pulsemill.session import default_settings
from pulsemill.sources.filesystem import OwnedFolder
from pulsemill.sources.object_store import ObjectStore
from pulsemill.sources.tables import write_table
from pulsemill.sources.versioned import VersionedTable, merge_latest_by_key
from tests.builders import settings, table
from tests.comparison import assert_rows_equal

# The endpoint and credentials are dummy test values.
STORE_ENVIRONMENT = {
    "PULSEMILL_STORE_BUCKET": "telemetry",
    "PULSEMILL_STORE_ENDPOINT": "http://store.invalid:9000",
    "PULSEMILL_STORE_ACCESS_KEY": "made-up-access",
    "PULSEMILL_STORE_SECRET_KEY": "made-up-secret",
}


def create_key_value_df(spark, *rows):
    return table(spark, "key string, value long", rows)


@pytest.mark.parametrize(
    "output", ["", "/events", "/events/inside", "/other/../events/"]
)
def test_write_rejects_output_path_overlapping_input(spark, root, output):
    with pytest.raises(ValueError, match="overlaps"):
        write_table(spark.range(1), f"file://{root}{output}", inputs=[f"{root}/events"])


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="earlier run"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_write_does_not_overwrite_table_from_another_spark_job(spark, root):
    spark.range(3).write.parquet(f"{root}/theirs")
    for _ in range(2):
        with pytest.raises(ValueError, match="earlier run"):
            write_table(spark.range(1), f"{root}/theirs")
    assert spark.read.parquet(f"{root}/theirs").count() == 3


def test_write_overwrites_output_of_completed_or_failed_run(spark, root):
    write_table(spark.range(3), root)
    assert_rows_equal(write_table(spark.range(2), root), [(0,), (1,)])
    with pytest.raises(Exception, match="made-up failure"):
        write_table(
            spark.range(1).select(raise_error("made-up failure").cast("long")), root
        )
    assert_rows_equal(write_table(spark.range(1), root), [(0,)])


def test_upsert_replaces_by_key_and_ignores_duplicate_version(spark, root):
    versioned_table = VersionedTable(spark, root, merge_latest_by_key(["key"]))
    versioned_table.replace(create_key_value_df(spark, ("a", 1), (None, 1)), version=0)
    versioned_table.upsert(
        create_key_value_df(spark, (None, None), ("b", 2)), version=1
    )
    versioned_table.upsert(create_key_value_df(spark, ("b", 99)), version=1)
    assert_rows_equal(versioned_table.read(), [("a", 1), (None, None), ("b", 2)])


def test_failed_write_preserves_last_committed_version(spark, root):
    versioned_table = VersionedTable(spark, root)
    versioned_table.replace(spark.range(2), version=0)
    failing_expr = expr("if(id < 8, id, raise_error('made-up failure'))")
    with pytest.raises(Exception, match="made-up failure"):
        versioned_table.replace(
            spark.range(9).select(failing_expr.alias("id")), version=1
        )

    reopened_table = VersionedTable(spark, root)
    assert_rows_equal(reopened_table.read(), [(0,), (1,)])
    reopened_table.replace(spark.range(1), version=1)
    assert_rows_equal(reopened_table.read(), [(0,)])


def test_compaction_limits_folder_count_and_deletes_only_owned_folders(spark, root):
    VersionedTable(spark, root).replace(
        create_key_value_df(spark, ("old", 0)), version=0
    )
    versioned_table = VersionedTable(
        spark, root, merge_latest_by_key(["key"]), compact_every=2
    )
    for version in range(1, 9):
        versioned_table.upsert(create_key_value_df(spark, ("new", version)), version)
    assert_rows_equal(versioned_table.read(), [("old", 0), ("new", 8)])
    assert {int(folder.name.split("-")[0]) for folder in Path(root).iterdir()} == {
        0,
        6,
        7,
        8,
    }


def test_small_deltas_are_compacted_without_rewriting_large_snapshot(spark, root):
    versioned_table = VersionedTable(spark, root, compact_every=2)
    versioned_table.replace(spark.range(100_000), version=0)
    for version in range(1, 8):
        versioned_table.upsert(spark.range(-version, 1 - version), version)
    current_df = VersionedTable(spark, root).read()
    assert_rows_equal(current_df.filter("id <= 0"), [(-number,) for number in range(8)])
    versions = {
        int(Path(file).parent.name.split("-")[0]) for file in current_df.inputFiles()
    }
    assert versions == {0, 4, 6, 7}


def test_owned_folder_rejects_existing_path(spark, root):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, root)


def test_custom_endpoint_uses_path_style_access_and_static_credentials(spark):
    store = ObjectStore.from_environment(STORE_ENVIRONMENT)
    options = {
        name.removeprefix("fs.s3a.bucket.telemetry."): value
        for name, value in store.hadoop_options().items()
    }
    assert options == {
        "aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
        "access.key": "made-up-access",
        "secret.key": "made-up-secret",
        "endpoint": "http://store.invalid:9000",
        "path.style.access": "true",
    }
    assert store.connect(spark) == "s3a://telemetry"
    assert "made-up" not in repr(store)


def test_bucket_only_config_uses_default_credentials_provider():
    assert ObjectStore.from_environment({}) is None
    store = ObjectStore.from_environment({"PULSEMILL_STORE_BUCKET": "telemetry"})
    (provider,) = store.hadoop_options().values()
    assert provider.endswith(".DefaultCredentialsProvider")
    with pytest.raises(ValueError, match="both"):
        ObjectStore("telemetry", access_key="made-up-access")


def test_materialize_uses_checkpoint_dir_and_temporary_steps_are_deleted(spark, root):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": root}):
            retained_df = workspace.materialize(spark.range(3))
            with workspace.temporary_steps():
                workspace.materialize(retained_df)
                assert len(list(Path(root).glob("*/step-*"))) == 2
    assert len(list(Path(root).glob("*/step-*"))) == 1
    assert retained_df.count() == 3


def test_cluster_never_falls_back_to_local_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark)


def test_defaults_do_not_override_session_conf_and_are_unset_on_exit(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["8", "5"]
    assert [spark.conf.get(key, None) for key in defaults] == ["8", None]
