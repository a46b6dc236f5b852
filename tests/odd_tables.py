"""Generate small edge-case tables. All rows are synthetic, and many are deliberately corrupted.

They cover cases that jobs must handle but that are rare in typical data: NaN and infinity, signed
zeros, hot keys holding a third of the rows, ties, overlapping commit ranges and malformed payloads.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from pulsemill.schema import PAYLOAD_FIELDS
from tests.builders import (
    COMMIT_LOG_SCHEMA,
    EVENTS_SCHEMA,
    INFINITY,
    MESSAGES_SCHEMA,
    METRICS_SCHEMA,
    NAN,
    arrow_table,
)

SCHEMAS = {
    "stored_events": EVENTS_SCHEMA,
    "exported_events": EVENTS_SCHEMA.removesuffix(", event_time timestamp"),
    "topic_messages": MESSAGES_SCHEMA,
    "window_history": METRICS_SCHEMA.replace("window", "time_window"),
    "sink_batches": COMMIT_LOG_SCHEMA,
}

_FIRST_DAY = datetime(2025, 3, 26)
_TOPIC_START = datetime(2025, 4, 2, 23)
_DEVICE_TYPES = ("probe", "Probe", " probe", "", None, 'a,"b"\n', "débit", "débit")
_DEVICE_IDS = ("", None, "HUB", "\U0001f321", "Ｈ", *(f"d{i}" for i in range(12)))
_FIRST_OFFSETS = {0: 0, 1: 4090, 7: 2**40 - 100}
_MALFORMED_PAYLOADS = (
    None,
    b"",
    b"\xff\xfe\x00",
    b"plain text",
    b"{}",
    b"7",
    b"null",
    b'{"device_id": "d1"',
)


def write_edge_case_tables(output_dir: Path) -> str:
    """Write the edge-case tables as Parquet and return the directory path."""
    rng = Random(7)
    stored_events = list(_generate_stored_events(rng))
    return _write(
        output_dir,
        {
            "stored_events": stored_events,
            "exported_events": _generate_exported_events(rng, stored_events),
            "topic_messages": _generate_topic_messages(rng, stored_events),
            "window_history": _generate_window_history(rng),
            "sink_batches": _generate_sink_batches(rng),
        },
    )


def write_empty_tables(output_dir: Path) -> str:
    """Write an empty Parquet table for each schema and return the directory path."""
    return _write(output_dir, dict.fromkeys(SCHEMAS, ()))


def _write(output_dir: Path, tables: Mapping[str, Iterable]) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_event(rng: Random, time: datetime, **overrides: object) -> dict:
    timestamp_strings = (
        f"{time.isoformat()}Z",
        f"{(time + timedelta(hours=5.5)).isoformat()}+05:30",
        time.isoformat(" "),
    )
    special_values = (None, NAN, INFINITY, -INFINITY, 0.0, -0.0)
    event_ids = (f"{rng.getrandbits(64):x}", "0", None, "")
    return {
        "event_id": rng.choices(event_ids, [60, 33, 5, 2])[0],
        "device_id": "hub" if rng.random() < 1 / 3 else rng.choice(_DEVICE_IDS),
        "device_type": "probe",
        "event_timestamp": rng.choice(timestamp_strings),
        "event_duration": round(rng.lognormvariate(3, 1), 1) + 0.1,
        "value": (
            rng.choice(special_values) if rng.random() < 0.04 else rng.gauss(20, 5)
        ),
        "event_time": time,
        **overrides,
    }


def _generate_edge_case_event(rng: Random, time: datetime) -> dict:
    override_choices = (
        {
            "event_duration": rng.choice(
                [None, 0.0, -0.0, -3.0, NAN, INFINITY, -INFINITY]
            )
        },
        {
            "event_duration": rng.choice(
                [1e-300, 0.5, 1.0, 8.0, 8.000000000000002, 1e15]
            )
        },
        {
            "event_timestamp": rng.choice(
                [None, "", "soon", "1743000000", "2025-02-30", "2025"]
            )
        },
        {"event_time": rng.choice([None, time - timedelta(hours=1)])},
        {},
        {},
    )
    return _generate_event(
        rng,
        time,
        device_type=rng.choice(_DEVICE_TYPES[1:]),
        **rng.choice(override_choices),
    )


def _random_time_in_day(rng: Random, day: int) -> datetime:
    return _FIRST_DAY + timedelta(days=day + rng.random())


def _generate_stored_events(rng: Random) -> Iterator[dict]:
    for day in (0, 3, 4, 5, 6, 7):
        yield from (
            _generate_event(rng, _random_time_in_day(rng, day)) for _ in range(1000)
        )
    yield _generate_event(rng, _random_time_in_day(rng, 0), event_duration=NAN)
    yield _generate_event(rng, _random_time_in_day(rng, 3), event_duration=INFINITY)
    for num_ids, day in ((499, 1), (500, 2)):
        for i in range(num_ids):
            yield _generate_event(
                rng, _random_time_in_day(rng, day), event_id=f"c{i}", event_duration=0.1
            )
    for minute in range(45):
        time = _FIRST_DAY + timedelta(days=2, minutes=minute - 20)
        stuck_event = _generate_event(
            rng, time, device_id="stuck", device_type="", value=float(minute // 19)
        )
        yield from [stuck_event] * (1 + minute % 2)
    for _ in range(500):
        yield from [
            _generate_edge_case_event(rng, _random_time_in_day(rng, rng.randrange(8)))
        ] * rng.randint(1, 2)
    for device_type in ("presence_beam", "thermo_probe", "hygro_probe") * 60:
        yield _generate_event(
            rng,
            _FIRST_DAY + timedelta(hours=rng.randrange(30)),
            device_type=device_type,
        )


def _generate_exported_events(rng: Random, stored_events: list[dict]) -> list[dict]:
    new_events = [
        _generate_event(rng, _random_time_in_day(rng, -2)) for _ in range(1000)
    ]
    edge_cases = [
        _generate_edge_case_event(rng, _random_time_in_day(rng, -1)) for _ in range(100)
    ]
    updated_events = [
        {**row, "value": 1.0} for row in rng.sample(new_events + stored_events, 60)
    ]
    return new_events + new_events[:30] + edge_cases + edge_cases[:30] + updated_events


def _generate_payload(rng: Random, event: dict) -> bytes | None:
    json_text = json.dumps(
        {name: event[name] for name in PAYLOAD_FIELDS}, ensure_ascii=False
    )
    suffixes = (
        ', "value": "12"}',
        ', "extra": {"a": [1]}}',
        ', "event_id": 7}',
        "} x",
        "}\n",
        "",
    )
    random_value = rng.random()
    if random_value < 0.02:
        return rng.choice([*_MALFORMED_PAYLOADS, f"[{json_text}]".encode()])
    return (
        json_text[:-1] + rng.choice(suffixes) if random_value < 0.08 else json_text
    ).encode()


def _generate_topic_messages(rng: Random, stored_events: list[dict]) -> Iterator[tuple]:
    offsets = dict(_FIRST_OFFSETS)
    for second in range(0, 6 * 3600, 8):
        if 5000 < second < 7200:
            continue
        arrival_time = _TOPIC_START + timedelta(
            seconds=second // 20 * 20 + rng.choice([0, 0, -45.5])
        )
        time = arrival_time - timedelta(
            seconds=rng.choices([1.25, 120, 400, -30], [85, 5, 8, 2])[0]
        )
        candidates = [
            _generate_event(rng, time),
            _generate_edge_case_event(rng, time),
            rng.choice(stored_events),
        ]
        payload = _generate_payload(rng, rng.choices(candidates, [80, 17, 3])[0])
        for _ in range(2 if rng.random() < 0.05 else 1):
            partition = rng.choices(list(offsets), [4, 1, 1])[0]
            yield partition, offsets[partition], arrival_time, payload
            offsets[partition] += rng.choices([1, 2, 70], [96, 3, 1])[0]


def _generate_window_history(rng: Random) -> Iterator[tuple]:
    for device_type in ("probe", "", None, "constant"):
        for minute in range(1300, 1700):
            start = _FIRST_DAY + timedelta(minutes=minute)
            window = {"start": start, "end": start + timedelta(minutes=1)}
            baseline = (
                0.1 if device_type == "constant" else rng.gauss(minute // 150 * 9, 1)
            )
            for _ in range(rng.choices([0, 1, 3], [1, 8, 1])[0]):
                metric_value = rng.choices(
                    [baseline, None, NAN, INFINITY], [90, 4, 3, 3]
                )[0]
                yield window, device_type, metric_value
    yield from [({"start": None, "end": None}, "probe", 1.0)] * 2


def _generate_sink_batches(rng: Random) -> Iterator[tuple]:
    for sink in ("events", "metrics", "Events"):
        for partition, first_offset in {**_FIRST_OFFSETS, 9: 0}.items():
            for batch_id in range(0 if (sink, partition) == ("events", 1) else 30):
                start_offset = first_offset + rng.randrange(600)
                length = rng.choice([0, 1, 5, 20, 64, 130])
                time = _TOPIC_START + timedelta(seconds=20 * rng.randrange(-5, 1000))
                committed_at = rng.choice([time] * 5 + [None])
                yield sink, batch_id, partition, start_offset, start_offset + length, committed_at
    yield "metrics", 30, 7, 0, 2**50, _TOPIC_START + timedelta(hours=3)
