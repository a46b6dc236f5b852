"""Test payload parsing, validation and serialization. The malformed payloads are synthetic."""

import json
from datetime import date, datetime
from random import Random

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col

from pulsemill.functions import times
from pulsemill.operators import quality
from pulsemill.operators.events import (
    clean_messages,
    encode_events,
    ensure_event_time,
    parse_messages,
    rejected_messages,
)
from pulsemill.operators.salvage import salvage_events
from pulsemill.schema import PAYLOAD_FIELDS
from tests import brute_force
from tests.builders import (
    INFINITY,
    NAN,
    timestamp_at,
    event,
    events,
    messages,
    payload,
    table,
)
from tests.comparison import assert_rows_equal, collect_rows


def payload_with_extra_fields(fields_json: str) -> bytes:
    return payload()[:-1] + f", {fields_json}}}".encode()


VALID_TIMESTAMPS = {
    "2024-01-01T00:00:10Z": timestamp_at(10),
    "2024-01-01T00:00:10.123456+00:00": timestamp_at(10.123456),
    "2024-01-01T00:00:10.5Z": timestamp_at(10.5),
    "2024-01-02T01:30:00+02:00": timestamp_at(hours=23.5),
    "2024-01-01T05:30+05:30": timestamp_at(),
    "2023-12-31T16:00:00.000-08:00": timestamp_at(),
    "2024-01-01 00:00:10": timestamp_at(10),
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-02-29": datetime(2024, 2, 29),
    "2024-02": datetime(2024, 2, 1),
    "2024": timestamp_at(),
    "1969-12-31T23:59:59.25Z": datetime(1969, 12, 31, 23, 59, 59, 250_000),
}
INVALID_TIMESTAMPS = (
    None,
    "",
    "now",
    "1704067200",
    "01/02/2024 10:00",
    "2023-02-29",
    "2024-02-30T00:00:00Z",
    "2024-01-01T25:00:00Z",
    "2024-01-01T00:00:10Z\n",
    "10:11:12",
)
MALFORMED_PAYLOADS = (
    b"not json",
    b"\xff\xfe\x00\x01",
    b" ",
    b"7",
    b"null",
    b'"text"',
    payload()[:-1],
    payload()[:40],
    b"[" + payload() + b"]",
    payload() + b" trailing",
    payload() + payload(),
    payload() + b"," + payload(),
    payload().replace(b'"', b"'"),
    payload_with_extra_fields('"value": "oops"')[:-1],
    payload() + b'],"closed":true} junk',
    payload() + b'],"items":[{},' + payload(),
    payload() + b",{}]} junk",
    *(
        payload_with_extra_fields(f'"other": {token}')
        for token in ("+INF", "-INF", "+Infinity", "01", "1.")
    ),
    payload_with_extra_fields("1: 2"),
)


def test_timestamps_are_parsed_as_iso_8601_in_utc(spark):
    expected = [
        *VALID_TIMESTAMPS.items(),
        *((text, None) for text in INVALID_TIMESTAMPS),
    ]
    input_df = table(spark, "text string", [(text,) for text, _ in expected])
    assert_rows_equal(
        input_df.select("text", times.parse_event_time(col("text"))), expected
    )


def test_timestamps_are_formatted_and_bucketed_in_utc(spark):
    timestamps = set(VALID_TIMESTAMPS.values())
    time_col = col("time")
    result_df = table(
        spark, "time timestamp", [(timestamp,) for timestamp in timestamps]
    ).select(
        times.format_event_time(time_col),
        times.calendar_day(time_col),
        times.hour_of_day(time_col),
        times.period_start(time_col, times.MINUTE),
    )
    expected = [
        (
            f"{timestamp.isoformat(timespec='microseconds')}+00:00",
            timestamp.date(),
            timestamp.hour,
            timestamp.replace(second=0, microsecond=0),
        )
        for timestamp in timestamps
    ]
    assert_rows_equal(result_df, expected)


def test_local_days_handle_dst_transitions(spark):
    expected = [
        (datetime(2025, 3, 29, 22, 59, 59), date(2025, 3, 29), 24),
        (datetime(2025, 3, 29, 23), date(2025, 3, 30), 23),
        (datetime(2025, 3, 30, 22), date(2025, 3, 31), 24),
        (datetime(2025, 10, 26, 22, 30), date(2025, 10, 26), 25),
    ]
    day_col = times.calendar_day(col("time"), "Europe/Berlin")
    input_df = table(spark, "time timestamp", expected)
    assert_rows_equal(
        input_df.select("time", day_col, times.day_hours(day_col, "Europe/Berlin")),
        expected,
    )


def test_numeric_field_accepts_only_numbers_without_affecting_other_fields(spark):
    cases = {
        "1": 1.0,
        "-2.5e2": -250.0,
        "123456789012345678901234567890": 1.2345678901234568e29,
        "NaN": NAN,
        '"NaN"': NAN,
        "Infinity": INFINITY,
        '"-Infinity"': -INFINITY,
        **dict.fromkeys(
            ['"1.5"', '""', '"oops"', "null", "true", "[1]", '{"value": 1}']
        ),
        **dict.fromkeys(['{"a":1,"a":2}', '"+INF"', '4, "value": "oops"']),
        "0." + "3" * 2000: 1 / 3,
        '"oops", "value": 4': 4.0,
        '3, "Value": 4, "more": {"value": 5}': 3.0,
    }
    parsed_df = parse_messages(
        messages(
            spark, [payload_with_extra_fields(f'"value": {text}') for text in cases]
        )
    )
    assert_rows_equal(
        parsed_df.select("message_offset", "event_id", "event_duration", "value"),
        [(offset, "e1", 1.5, value) for offset, value in enumerate(cases.values())],
    )


def test_string_field_preserves_strings_and_reads_other_types_as_raw_json(spark):
    cases = {
        **{
            number: number
            for number in ("7", "12345678.5", "1.50", "-0", "1e2", "1e999", "NaN")
        },
        '[1.50,"2",{"3":4e0}]': '[1.50,"2",{"3":4e0}]',
        "true": "true",
        '{"a":[1]}': '{"a":[1]}',
        "null": None,
        '""': "",
        '" K\\u00fchl } \\" "': ' Kühl } " ',
        json.dumps("x" * 70_000): "x" * 70_000,
    }
    parsed_df = parse_messages(
        messages(
            spark, [payload_with_extra_fields(f'"event_id": {text}') for text in cases]
        )
    )
    assert_rows_equal(
        parsed_df.select("message_offset", "event_id"), enumerate(cases.values())
    )


def test_parsing_ignores_whitespace_and_field_order(spark):
    fields = json.loads(payload())
    json_variants = [
        json.dumps(fields, indent=2) + "\n",
        json.dumps(fields, sort_keys=True, separators=(",", ":")),
        f"\t {json.dumps(fields)} ",
    ]
    parsed_df = parse_messages(
        messages(spark, [text.encode() for text in json_variants])
    )
    assert_rows_equal(
        parsed_df.select(*fields), [tuple(fields.values())] * len(json_variants)
    )


def test_all_fields_are_null_unless_payload_is_single_json_object(spark):
    parsed_df = parse_messages(messages(spark, [None, b"", *MALFORMED_PAYLOADS]))
    assert set(collect_rows(parsed_df.select("is_object", *PAYLOAD_FIELDS))) == {
        (False, *[None] * 6)
    }


def test_fuzzed_payloads_match_python_reference_parser(spark):
    rng = Random(1)
    fragments = [
        *'{}[]",:\\ \n.-e05x\0',
        "",
        "",
        "null",
        "NaN",
        '"value":',
        '{"a":1}',
        "1e999",
    ]
    fuzzed_payloads = []
    for _ in range(3000):
        text = payload().decode()
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(fragments)
                + text[index + rng.choice([0, 1, 3]) :]
            )
        fuzzed_payloads.append(text.encode())
    assert_rows_equal(
        parse_messages(messages(spark, fuzzed_payloads)).select(
            "payload", *PAYLOAD_FIELDS
        ),
        [(text, *brute_force.parse_payload(text)) for text in fuzzed_payloads],
    )


def test_every_message_is_valid_or_rejected_with_first_validation_error(spark):
    cases = [
        (None, "empty"),
        (b"", "empty"),
        *((raw_payload, "malformed") for raw_payload in MALFORMED_PAYLOADS),
        (b"{}", "bad_time"),
        (payload(event_timestamp="soon", event_duration=-1), "bad_time"),
        (payload(event_duration="1.5"), "no_duration"),
        (payload().replace(b"event_duration", b"Event_Duration"), "no_duration"),
        (payload(event_duration=0), "non_positive_duration"),
        (payload(event_duration=-INFINITY), "non_positive_duration"),
        (payload(event_duration=NAN), None),
        (payload(event_id=None, device_id=None, device_type=None, value=None), None),
    ]
    messages_df = messages(spark, [raw_payload for raw_payload, _ in cases])
    assert_rows_equal(
        rejected_messages(messages_df).select("payload", "reason", "payload_bytes"),
        [
            (raw_payload, reason, len(raw_payload or b""))
            for raw_payload, reason in cases
            if reason
        ],
    )
    assert_rows_equal(
        clean_messages(messages_df).select("message_offset"),
        [(offset,) for offset, (_, reason) in enumerate(cases) if not reason],
    )


def test_only_unambiguous_errors_are_repaired(spark):
    json_like_id = '"event_duration": "7"'
    repairable_payloads = [
        b"[" + payload(device_id=json_like_id) + b"]",
        payload(device_id=json_like_id, event_duration="1.5", value="2"),
        payload(device_id=json_like_id).replace(
            b'"event_duration"', b'"Event_Duration"'
        ),
        payload(device_id=json_like_id, event_timestamp="1704067210"),
        payload(device_id=json_like_id, event_timestamp=1704067210000),
        payload(
            device_id=json_like_id, event_timestamp="1704067210", EVENT_DURATION=9000
        ),
    ]
    skipped_payloads = [
        payload(),
        payload()[:-1],
        b"[" + payload() + b"," + payload() + b"]",
        payload(event_duration="-1"),
        payload(event_duration=-1, EVENT_DURATION=5),
        payload(EVENT_DURATION=5).replace(b'"event_duration"', b'"Event_Duration"'),
        payload(event_timestamp="01/02/2024 10:00"),
    ]
    repaired_df = salvage_events(
        rejected_messages(messages(spark, repairable_payloads + skipped_payloads))
    )
    assert_rows_equal(
        repaired_df.select(
            "message_offset", "device_id", "event_duration", "value", "event_time"
        ),
        [
            (offset, json_like_id, 1.5, 2.0, timestamp_at(10))
            for offset in range(len(repairable_payloads))
        ],
    )


def test_event_time_is_derived_only_if_the_column_is_absent(spark):
    events_df = events(spark, [event(event_time=None, event_timestamp="2024")])
    assert collect_rows(ensure_event_time(events_df).select("event_time")) == [(None,)]
    assert collect_rows(
        ensure_event_time(events_df.drop("event_time")).select("event_time")
    ) == [(timestamp_at(),)]


@pytest.mark.parametrize(
    ("text", "fields"),
    [
        (
            '{"value": "1", "event_id": 1, "a": [{"b":1}], "b": {}, "c": false, "device_id": null}',
            [
                ("value", "string", False),
                ("event_id", "number", False),
                ("a", "array", False),
                ("b", "object", False),
                ("c", "boolean", False),
                ("device_id", "null", True),
            ],
        ),
        (
            '{"value": "x", "v\\u0061lue": -1e3, "": "", "q\\"": "{\\"a\\": 1}"}',
            [("value", "number", True), ("", "string", False), ('q"', "string", False)],
        ),
    ],
)
def test_schema_drift_lists_top_level_fields_of_valid_objects(spark, text, fields):
    drift_df = quality.schema_drift(
        messages(spark, [text.encode(), text.encode(), *MALFORMED_PAYLOADS])
    )
    assert_rows_equal(
        drift_df,
        [
            (name, json_type, 2, timestamp_at(0), timestamp_at(1), matches_schema)
            for name, json_type, matches_schema in fields
        ],
    )


TEXT_STRATEGY = strategies.none() | strategies.text()
NUMBER_STRATEGY = strategies.none() | strategies.floats()
EVENT_STRATEGY = strategies.builds(
    event,
    event_id=TEXT_STRATEGY,
    device_id=TEXT_STRATEGY,
    device_type=TEXT_STRATEGY,
    event_duration=NUMBER_STRATEGY,
    value=NUMBER_STRATEGY,
    event_time=strategies.none()
    | strategies.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(rows=strategies.lists(EVENT_STRATEGY, min_size=20, max_size=40))
def test_encode_parse_round_trip(spark, rows):
    events_df = events(spark, rows)
    expected_df = events_df.drop("event_timestamp")
    parsed_df = parse_messages(encode_events(events_df)).select(*expected_df.columns)
    assert_rows_equal(parsed_df, collect_rows(expected_df))
