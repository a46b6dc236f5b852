"""Tests that a Bloom filter limits the shuffle to candidate rows when a lookup is too large to broadcast."""

import pytest

from pulsemill.llm.bloom import BloomFilteredLookup
from pulsemill.skew import lookup
from tests.builders import table
from tests.comparison import assert_rows_equal

LOOKUP_ENTRIES = {None: "none", **{key: str(key) for key in range(0, 5000, 50)}}
KEYS = [None, None, 50, *range(5000)]


@pytest.fixture
def rows(spark):
    return table(spark, "key long", zip(KEYS))


@pytest.fixture
def listed(spark):
    return BloomFilteredLookup(
        table(spark, "key long, name string", LOOKUP_ENTRIES.items()), ["key"]
    )


def test_joins_are_exact(rows, listed, any_limits):
    assert_rows_equal(
        listed.attach(rows),
        [(key, LOOKUP_ENTRIES[key]) for key in KEYS if key in LOOKUP_ENTRIES],
    )
    assert_rows_equal(
        listed.attach(rows, "left"), [(key, LOOKUP_ENTRIES.get(key)) for key in KEYS]
    )
    assert_rows_equal(
        listed.exclude(rows), [(key,) for key in KEYS if key not in LOOKUP_ENTRIES]
    )


def test_bloom_filter_prunes_rows_before_shuffle_join(
    rows, listed, tight_limits, monkeypatch
):
    monkeypatch.setattr(lookup, "null_safe_join", lambda left, *_: left)
    match_count = sum(key in LOOKUP_ENTRIES for key in KEYS)
    assert match_count <= listed.attach(rows).count() < match_count + 10
