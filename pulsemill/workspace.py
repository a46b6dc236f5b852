"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pulsemill.session import is_local
from pulsemill.sources.filesystem import OwnedFolder

_steps_in_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "steps_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A single-machine session that names none gets a temporary folder until the process ends.
    A cluster must name one, because its executors share no local disk.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_folder = tempfile.mkdtemp(prefix="pulsemill-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/pulsemill/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and return a DataFrame that reads it back.

    This truncates the lineage, and unlike a cache the result survives executor loss. The files are
    deleted when the enclosing :func:`temporary_steps` block exits, or else on application exit.
    """
    spark = df.sparkSession
    folder = OwnedFolder(spark, new_folder_path(spark, "step"))
    scoped_folders = _steps_in_scope.get()
    try:
        df.write.parquet(folder.uri)
    finally:
        if scoped_folders is None:
            folder.remove_at_exit()
        else:
            scoped_folders.append(folder)
    return spark.read.schema(df.schema).parquet(folder.uri)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete everything :func:`materialize` wrote inside the block when the block exits.

    Long-running jobs wrap each unit of work in this. DataFrames materialized inside the block
    must not be used after it.
    """
    scoped_folders: list[OwnedFolder] = []
    token = _steps_in_scope.set(scoped_folders)
    try:
        yield
    finally:
        _steps_in_scope.reset(token)
        for folder in scoped_folders:
            folder.remove()
