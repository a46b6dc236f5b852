"""A fake data source with Kafka's column and option names, for testing without a broker.

Messages and the supplied options are stored in the directory set by `kafka.bootstrap.servers`.
"""

import json
import uuid
from datetime import datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


class FakeBroker(DataSource):
    def schema(self):
        return (
            "key binary, value binary, partition int, offset long, timestamp timestamp"
        )

    def writer(self, schema, overwrite):
        folder = self._folder("producer", columns=schema.names)
        return _Producer(folder, int(self.options.get("disconnect.once.after", -1)))

    def reader(self, schema):
        return _Consumer(self._folder("consumer"))

    def simpleStreamReader(self, schema):
        return _StreamConsumer(self._folder("subscriber"))

    def _folder(self, role, **metadata):
        folder = Path(self.options["kafka.bootstrap.servers"])
        (folder / f"{role}.json").write_text(json.dumps({**self.options, **metadata}))
        return folder


class _Producer(DataSourceWriter):
    def __init__(self, folder, disconnect_after):
        self.folder = folder
        self.disconnect_after = disconnect_after

    def write(self, iterator):
        for num_sent, row in enumerate(iterator):
            if (
                num_sent == self.disconnect_after
                and not (self.folder / "disconnected").exists()
            ):
                (self.folder / "disconnected").touch()
                raise ConnectionError("made-up failure")
            (self.folder / f"{uuid.uuid4().hex}.message").write_bytes(row.value)
        return WriterCommitMessage()


class _Consumer(DataSourceReader):
    def __init__(self, folder):
        self.folder = folder

    def read(self, partition):
        for offset, file in enumerate(sorted(self.folder.glob("*.message"))):
            yield None, file.read_bytes(), 0, offset, datetime.fromtimestamp(
                file.stat().st_mtime
            )


class _StreamConsumer(SimpleDataSourceStreamReader):
    def __init__(self, folder):
        self.consumer = _Consumer(folder)

    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        records = list(self.consumer.read(None))
        return iter(records[start["next"] :]), {"next": len(records)}

    def readBetweenOffsets(self, start, end):
        return iter(list(self.consumer.read(None))[start["next"] : end["next"]])
