"""Expressions that parse and serialize JSON message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    btrim,
    coalesce,
    concat,
    exists,
    format_string,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    md5,
    octet_length,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)

from pulsemill.functions.measures import is_finite
from pulsemill.schema import NUMBER_FIELDS, PAYLOAD_FIELDS, TEXT_FIELDS

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# The only non-numeric literals accepted as numbers, whether quoted or not.
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")
# Match everything up to the next number outside a string, plus that number if it ends a value.
_UP_TO_NUMBER = r'(?:"(?:[^"\\]++|\\.)*+"|[^"\dNI-]++)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN|-?Infinity"
_NEXT_NUMBER = rf"\G({_UP_TO_NUMBER})({_NUMBER})(?=\s*+[,}}\]])"

# Match consecutive members from the start of an object while their values are simple scalars.
_UP_TO_VALUE = r'(?:[{,]\s*+"[^"\\]*+":\s*+(?:null|true|false)?)++'
_PLAIN_STRING = r'(")[^"\\\x00-\x1f]*+"'
_PLAIN_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[\s,}])"
_PLAIN_MEMBER = rf"\G({_UP_TO_VALUE})(?:{_PLAIN_STRING}|{_PLAIN_NUMBER})"

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def decode_payload(payload: Column) -> Column:
    """Decode payload bytes to a string. Invalid UTF-8 never raises an error."""
    return payload.cast("string")


def payload_bytes(payload: Column) -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return coalesce(octet_length(payload), lit(0)).cast("long")


def encode_event_json() -> Column:
    """Serialize a row's six payload fields as a UTF-8 JSON object, including null fields."""
    return to_json(struct(*PAYLOAD_FIELDS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def parse_typed(text: Column) -> Column:
    """Parse on the fast path, which handles nearly all payloads; see :func:`extract_typed_event`."""
    # from_json ignores trailing content. There is none if no brace closes before the last byte.
    all_but_last_byte = substring(text.cast("binary"), 1, octet_length(text) - 1)
    no_trailing_content = ~all_but_last_byte.cast("string").contains("}")
    return _parse_strict_json(
        when(no_trailing_content, text), _build_event_ddl("double")
    )


def extract_typed_event(parsed: Column) -> Column:
    """Return the event, or null if the fast path failed or may have misparsed a field."""
    is_reliable = _is_well_formed(parsed)
    for name in NUMBER_FIELDS:
        is_reliable &= parsed[name].isNull() | is_finite(parsed[name])
    for name in TEXT_FIELDS:
        is_reliable &= parsed[name].isNull() | ~_may_be_reformatted_number(parsed[name])
    return when(
        is_reliable, struct(*(parsed[name].alias(name) for name in PAYLOAD_FIELDS))
    )


def parse_untyped(text: Column) -> Column:
    """Parse on the slow path, which handles every payload; see :func:`extract_untyped_event`.

    Each number is wrapped in sentinels and quoted, and all fields are read as strings. This
    preserves the original digits and leaves malformed JSON as the only error. The text is parsed
    as an array element between two sentinel objects, which detects trailing content or anything
    that closes the array early.
    """
    sentinel = _make_sentinel(text)
    quoted = regexp_replace(
        text, _NEXT_NUMBER, format_string('$1"%s$2%s"', sentinel, sentinel)
    )
    sentinel_object = format_string('{"event_id":"%s"}', sentinel)
    items = concat(sentinel_object, lit(","), quoted, lit(","), sentinel_object)
    envelope = concat(lit('{"items":['), items, lit("]}"))
    return _parse_strict_json(
        envelope, f"items array<struct<{_build_event_ddl('string')}>>"
    )


def extract_untyped_event(parsed: Column, text: Column) -> Column:
    """Return the event, or null if ``text`` was not exactly one JSON object.

    A numeric field with a non-numeric value becomes null; the other fields are unaffected.
    """
    sentinel = get(parsed["items"], 0)["event_id"]
    event = get(parsed["items"], 1)

    def as_text(value: Column) -> Column:
        # Inside a nested value, strip the quotes added around a number along with its sentinels.
        without_prefix = replace(value, concat(lit('"'), sentinel))
        return replace(replace(without_prefix, concat(sentinel, lit('"'))), sentinel)

    def as_number(value: Column) -> Column:
        is_number = value.startswith(sentinel) | value.isin(*_NON_FINITE_LITERALS)
        return when(is_number, replace(value, sentinel).try_cast("double"))

    fields = [as_text(event[name]).alias(name) for name in TEXT_FIELDS]
    fields += [as_number(event[name]).alias(name) for name in NUMBER_FIELDS]
    return when(_parsed_as_single_object(parsed, text), struct(*fields))


def is_single_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object."""
    return exists(
        array(parse_untyped(text)),
        lambda parsed: _parsed_as_single_object(parsed, text),
    )


def payload_shape(text: Column) -> Column:
    """Replace the leading simple numbers and strings in ``text`` with ``0`` and ``"0"``.

    Field names, types and syntax errors are preserved, so each distinct shape is parsed only once.
    """
    return regexp_replace(text, _PLAIN_MEMBER, r"$1$2\0$2")


def parse_members(text: Column) -> Column:
    """Parse all members of ``text`` into a map. Pass the result to :func:`extract_member_types`."""
    # 1 and "1" are indistinguishable in a map of strings, so prefix every string with a marker.
    marked = regexp_replace(text, _JSON_STRING, f'"{_STRING_MARKER}$1"')
    return from_json(when(is_single_json_object(text), marked), "map<string, string>")


def extract_member_types(members: Column) -> Column:
    """Return an array of (``field_name``, ``json_type``), or null if the text was not one object.

    For duplicate keys, only the last occurrence is listed.
    """
    entries = map_entries(members)
    keys = map_keys(members)

    def is_last(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    def describe(entry: Column) -> Column:
        name = substr(entry["key"], lit(len(_STRING_MARKER) + 1))
        return struct(
            name.alias("field_name"), _json_type(entry["value"]).alias("json_type")
        )

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return transform(
        when(has_duplicates, F.filter(entries, is_last)).otherwise(entries), describe
    )


def _build_event_ddl(number_type: str) -> str:
    types = dict.fromkeys(TEXT_FIELDS, "string") | dict.fromkeys(
        NUMBER_FIELDS, number_type
    )
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def _is_well_formed(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed["unreadable"].isNull()


def _parse_strict_json(text: Column, schema_ddl: str) -> Column:
    return from_json(text, f"{schema_ddl}, unreadable string", _STRICT_JSON_OPTIONS)


def _may_be_reformatted_number(value: Column) -> Column:
    """Check whether a string field may contain a number that the parser reformatted."""
    is_decimal = value.contains(".") & ~value.contains(":")
    is_decimal &= btrim(value, lit("0123456789.E-")) == ""
    return is_decimal | (value == "0") | value.endswith('Infinity"')


def _make_sentinel(text: Column) -> Column:
    """Build a sentinel from the hash of ``text``, so that it does not occur in the text itself."""
    return concat(lit("<"), md5(text), lit(">"))


def _parsed_as_single_object(parsed: Column, text: Column) -> Column:
    first, event, last = (get(parsed["items"], index) for index in range(3))
    has_sentinels = (first["event_id"] == last["event_id"]) & (
        last["event_id"] == _make_sentinel(text)
    )
    return (
        _is_well_formed(parsed)
        & (size(parsed["items"]) == 3)
        & event.isNotNull()
        & has_sentinels
    )


def _json_type(marked_value: Column) -> Column:
    json_type = when(marked_value.isNull(), "null")
    for character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(marked_value.startswith(character), type_name)
    return json_type.otherwise("number")
