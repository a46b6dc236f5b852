"""File and directory operations missing from the DataFrame API, for any Hadoop file system."""

from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import SparkSession

# The marker file for a completed batch write, and the writer option that enables it.
SUCCESS_MARKER = "_SUCCESS"
MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def configure(spark: SparkSession, options: Mapping[str, str]) -> None:
    """Set Hadoop configuration options for the file system connectors of a running session."""
    for name, value in options.items():
        spark._jsc.hadoopConfiguration().set(name, value)


class Location:
    """A file or directory accessed through Spark's Hadoop FileSystem client."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._system.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def names(self, prefix: str = "") -> list[str]:
        """List sorted entry names starting with ``prefix``; empty if the directory is missing."""
        if not self.exists():
            return []
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(f"{prefix}*")
        entries = self._system.listStatus(self._path, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def touch(self) -> None:
        """Create an empty file at this path if none exists."""
        self._system.createNewFile(self._path)

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_prefix = self.uri.rstrip("/") + "/"
        other_prefix = other.uri.rstrip("/") + "/"
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )


class OwnedFolder(Location):
    """A directory that did not exist before this run. Only such directories may be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion on application exit. It must already exist."""
        self._system.deleteOnExit(self._path)
