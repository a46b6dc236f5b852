"""Fault injection helpers that operate on directories created by the tests."""

from pathlib import Path

from pulsemill.streaming.sinks import Sink


def delete_last_commit(sink: Sink) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch output was written."""
    commits_dir = Path(sink.checkpoint, "commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
