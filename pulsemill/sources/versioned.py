"""A merge-on-read table on plain Parquet, for sinks that need upserts."""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from pulsemill.sources.filesystem import (
    MARK_SUCCESS_KEY,
    SUCCESS_MARKER,
    Location,
    OwnedFolder,
)

VERSION = "_version"
_SNAPSHOT, _CHANGES = "snapshot", "changes"

# Merges the snapshot (None if there is none yet) with later changes, which have a VERSION column.
Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def keep_all(table: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Append all changed rows. This is the merge function for tables without a key."""
    new_rows_df = changes.drop(VERSION)
    return new_rows_df if table is None else table.unionByName(new_rows_df)


def merge_latest_by_key(keys: Sequence[str]) -> Merge:
    """Return a merge function that keeps the latest row for each key."""

    def merge(table: DataFrame | None, changes: DataFrame) -> DataFrame:
        columns = changes.drop(VERSION).columns
        if table is not None:
            changes = changes.unionByName(table.withColumn(VERSION, lit(-1)))
        non_key_struct = struct(*(name for name in columns if name not in keys))
        latest_df = changes.groupBy(*keys).agg(
            max_by(non_key_struct, VERSION).alias("newest")
        )
        return latest_df.select(*keys, "newest.*").select(*columns)

    return merge


class _Layer(NamedTuple):
    """A committed directory covering ``span`` versions, up to and including ``version``."""

    version: int
    span: int
    kind: str
    folder: Location


class VersionedTable:
    """A table stored as a snapshot directory plus later change directories, merged on read.

    An upsert writes only its changes. Each write goes to a new directory that is committed by
    Spark's success marker, so interrupted writes are invisible. Writing an existing version is a
    no-op, so using batch IDs as versions makes replaying a micro-batch after a restart idempotent.
    A table supports a single writer and is tied to that writer's checkpoint.

    Files are sorted by the ``order`` columns to enable data skipping for filters on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Merge = keep_all,
        compact_every: int = 32,
        order: Sequence[str] = (),
    ) -> None:
        if compact_every < 2:
            raise ValueError("It takes at least two versions to fold any together.")
        self._spark = spark
        self._root = Location(spark, path)
        self._merge = merge
        self._compact_every = compact_every
        self._order = order
        self._complete: dict[str, _Layer] = {}
        self._written: dict[str, OwnedFolder] = {}

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been written."""
        return max((layer.version for layer in self._live_layers()), default=None)

    def holds(self, version: int) -> bool:
        """Return whether ``version`` has already been committed."""
        latest_version = self.version()
        return latest_version is not None and version <= latest_version

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest committed version, or the previous one if specified by ``as_of``."""
        snapshot_df, changes_df = self.parts(as_of)
        return (
            snapshot_df if changes_df is None else self._merge(snapshot_df, changes_df)
        )

    def parts(
        self, as_of: int | None = None
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the snapshot and later changes that :meth:`read` merges. One may be None."""
        layers = self._live_layers(as_of)
        if not layers:
            raise FileNotFoundError(f"No complete version under {self._root.uri}.")
        return self._scan(layers, _SNAPSHOT), self._scan(layers, _CHANGES)

    def stream_snapshot(self) -> DataFrame:
        """Read the latest snapshot as a stream that emits each row once."""
        snapshot_path = self._live_layers()[-1].folder.uri
        return self._spark.readStream.schema(self.read().schema).parquet(snapshot_path)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows``."""
        if not self.holds(version):
            self._supersede(rows, version, version + 1, _SNAPSHOT)

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Write ``changes`` as a new version, periodically compacting earlier layers."""
        if self.holds(version):
            return
        self._write(
            changes.withColumn(VERSION, lit(version).cast("long")), version, 1, _CHANGES
        )
        if version and version % self._compact_every == 0:
            self._fold(version)

    def compact(self) -> None:
        """Compact all changes into a new snapshot, so that reads need no merge."""
        layers = self._live_layers()
        if any(layer.kind == _CHANGES for layer in layers):
            self._supersede(
                self.read(), layers[0].version, layers[0].version + 1, _SNAPSHOT
            )

    def _fold(self, version: int) -> None:
        """Rewrite the snapshot if changes reach 25% of its size; otherwise compact only changes.

        Change layers are compacted in tiers, so their number grows only logarithmically.
        """
        layers = self._live_layers()
        change_layers = [layer for layer in layers if layer.kind == _CHANGES]
        snapshot_bytes = sum(
            layer.folder.size() for layer in layers if layer.kind == _SNAPSHOT
        )
        if 4 * sum(layer.folder.size() for layer in change_layers) >= snapshot_bytes:
            self.compact()
            return
        span = self._compact_every
        while version % (span * self._compact_every) == 0:
            span *= self._compact_every
        recent_layers = [
            layer for layer in change_layers if layer.version > version - span
        ]
        compacted_span = version - recent_layers[-1].version + recent_layers[-1].span
        self._supersede(
            self._scan(recent_layers, _CHANGES), version, compacted_span, _CHANGES
        )

    def _live_layers(self, as_of: int | None = None) -> list[_Layer]:
        """Return the committed layers that have not been superseded, newest first."""
        layers: list[_Layer] = []
        for layer in filter(None, map(self._layer, reversed(self._root.names()))):
            if as_of is not None and layer.version > as_of:
                continue
            if not layers or layer.version <= layers[-1].version - layers[-1].span:
                layers.append(layer)
            if layer.kind == _SNAPSHOT:
                break
        return layers

    def _layer(self, name: str) -> _Layer | None:
        """Return the named layer if committed, caching it to avoid repeated file system calls."""
        if name not in self._complete and (self._root / name / SUCCESS_MARKER).exists():
            version, span, kind, _ = name.split("-")
            self._complete[name] = _Layer(
                int(version), int(span), kind, self._root / name
            )
        return self._complete.get(name)

    def _scan(self, layers: list[_Layer], kind: str) -> DataFrame | None:
        paths = [layer.folder.uri for layer in layers if layer.kind == kind]
        return self._spark.read.parquet(*paths) if paths else None

    def _write(self, rows: DataFrame, version: int, span: int, kind: str) -> None:
        name = f"{version:012d}-{span:012d}-{kind}-{uuid.uuid4().hex}"
        self._written[name] = OwnedFolder(self._spark, f"{self._root.uri}/{name}")
        if self._order:
            rows = rows.sortWithinPartitions(*self._order)
        rows.write.option(MARK_SUCCESS_KEY, "true").parquet(self._written[name].uri)

    def _supersede(self, rows: DataFrame, version: int, span: int, kind: str) -> None:
        """Write a replacement layer, keeping old layers for active readers until the next call."""
        live_layers = self._live_layers()
        for name in list(self._written):
            if self._complete.get(name) not in live_layers:
                self._written.pop(name).remove()
                self._complete.pop(name, None)
        self._write(rows, version, span, kind)
