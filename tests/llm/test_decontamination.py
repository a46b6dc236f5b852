"""Tests for contamination detection against a brute-force comparison of all windows and benchmark items."""

import math
from collections import Counter
from random import Random

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from pulsemill.llm.decontamination import (
    ContaminationConfig,
    decontaminate,
    find_contamination,
)
from pulsemill.llm.window_simhash import PackedBitCounters, MultiIndexHasher
from tests.builders import table
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
TEMPLATE = "read the question and choose the one best answer from those below"
BENCHMARK_ITEMS = [
    (1, random_text(1, 14)),
    (2, random_text(2, 70)),
    (3, "la di " * 12),
    *((10 + n, f"{TEMPLATE} {random_text(10 + n, 20)}") for n in range(4)),
    (4, "One"),
    (None, random_text(5, 20)),
    (1, random_text(1, 14)),
    (6, None),
    (7, "?!"),
]


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


CONTAMINATED_DOCS = [
    (1, random_text(1, 14)),
    (2, f"{random_text('a', 300)} {random_text(1, 14).upper().replace(' ', ', ')}!"),
    (3, f"{replace_words(random_text(2, 70), 30)} {random_text('b', 40)}"),
    (4, f"{replace_words(random_text(2, 70), 10, 30, 50)} {random_text('c', 40)}"),
    (5, random_text(2, 62)),
    (6, f"{TEMPLATE} {random_text('d', 20)}"),
    (7, f"{random_text('e', 9)} {TEMPLATE} {random_text(11, 20)} {random_text(5, 20)}"),
    (8, "la di " * 200),
    (None, random_text(1, 14)),
    (1, random_text(1, 14)),
    *(
        (100 + n, f"{random_text(n, n)} {random_text(2, 70)} {random_text('f', 3)}")
        for n in (65, 66, 67, 131, 132)
    ),
]


def get_shingles(text):
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))]


def brute_force_matches(rows, items):
    items = [(item_id, Counter(get_shingles(text))) for item_id, text in set(items)]
    items = [(item_id, shingles) for item_id, shingles in items if shingles]
    doc_freq = Counter(shingle for _, shingles in items for shingle in shingles)

    def sum_idf_weights(shingles):
        idfs = (
            math.log1p(len(items) / (doc_freq[shingle] or 1))
            for shingle in shingles.elements()
        )
        return sum(math.ceil(1000 * (idf / math.log1p(len(items)))) for idf in idfs)

    for doc_id, text in set(rows):
        shingles = get_shingles(text)
        for item_id, item in items:
            if item.keys().isdisjoint(shingles):
                continue
            starts = range(max(len(shingles) - item.total() + 1, 1))
            windows = (
                Counter(shingles[start : start + item.total()]) for start in starts
            )
            similarities = [
                sum_idf_weights(window & item) / sum_idf_weights(window | item)
                for window in windows
            ]
            if (max_similarity := max(similarities)) >= 0.8:
                yield doc_id, item_id, max_similarity, similarities.index(
                    max_similarity
                )


def test_contamination_matches_brute_force(spark, any_limits):
    rows = CONTAMINATED_DOCS + EDGE_CASE_ROWS
    corpus_df = with_clashing_columns(
        documents(spark, rows), "item_id", "words", "size", "similarity"
    )
    matches_df = find_contamination(
        corpus_df,
        with_clashing_columns(
            table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS), "doc_id"
        ),
    )
    expected = list(brute_force_matches(rows, BENCHMARK_ITEMS))
    assert_rows_equal(matches_df.drop("text_hash", "distance"), expected)
    assert {row[0] for row in expected} == {
        1,
        2,
        3,
        5,
        7,
        8,
        None,
        165,
        166,
        167,
        231,
        232,
        9004,
    }


def test_drops_only_contaminated_rows(spark, any_limits):
    clean_rows = [(None, "harmless"), (1, "same id, other text"), (2, None), (2, None)]
    corpus_df = with_clashing_columns(
        documents(spark, clean_rows + CONTAMINATED_DOCS[8:10])
    )
    decontaminated_df = decontaminate(
        corpus_df, table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS[:1])
    )
    assert decontaminated_df.columns == corpus_df.columns
    assert_rows_equal(
        decontaminated_df,
        collect_rows(with_clashing_columns(documents(spark, clean_rows))),
    )


def test_reports_per_document_offsets_for_shared_passage(spark):
    # The item has ten shingles, so prefixes of 30 and 50 words split the passage into identical tiles.
    passage = f"{random_text('g', 25)} {random_text(1, 14)} {random_text('h', 25)}"
    rows = [
        (n, f"{random_text(100 + n % 4, 30 + n % 2 * 20)} {passage}")
        for n in range(300)
    ]
    matches_df = find_contamination(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS[:1])
    )
    assert_rows_equal(
        matches_df.select("doc_id", "start_word"),
        [(n, 55 + n % 2 * 20) for n in range(300)],
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), (CONTAMINATED_DOCS, [])]
)
def test_empty_input_returns_no_matches(spark, rows, items):
    assert find_contamination(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, items)
    ).isEmpty()


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError):
        ContaminationConfig(similarity=0)


@pytest.mark.parametrize("longest", [1, 63, 64, 3000])
def test_packed_counters_compute_bitwise_majority(spark, longest):
    rng = Random(longest)
    windows = [[rng.randrange(-(2**63), 2**63) for _ in range(n)] for n in (1, longest)]
    windows += [[-1] * longest, [0] * longest, ([-1, 0] * longest)[:longest]]
    rows = [
        (window_id, hash_value)
        for window_id, window in enumerate(windows)
        for hash_value in window
    ]
    counters = PackedBitCounters(longest)
    fingerprint = counters.fingerprint(
        [*map(F.sum, counters.lanes(col("hashed")))], F.count("*")
    )
    fingerprints_df = (
        table(spark, "number int, hashed long", rows).groupBy("number").agg(fingerprint)
    )
    for window_id, bits in collect_rows(fingerprints_df):
        set_bit_counts = [
            sum(hash_value >> bit & 1 for hash_value in windows[window_id])
            for bit in range(64)
        ]
        majority_bits = [
            2 * count > len(windows[window_id]) for count in set_bit_counts
        ]
        assert [bits >> bit & 1 for bit in range(64)] == majority_bits


@pytest.mark.parametrize(("radius", "count"), [(3, 4), (17, 6), (20, 8), (23, 8)])
def test_index_finds_each_fingerprint_within_hamming_radius_once(spark, radius, count):
    rng = Random(radius)
    hasher = MultiIndexHasher(radius, count)
    evenly_spread_bits = [i % count * 64 // count + i // count for i in range(radius)]
    bit_flips = [
        evenly_spread_bits,
        *(rng.sample(range(64), n) for n in [*range(radius + 4)] * 20),
    ]
    probes = [
        (probe_id, sum(1 << bit for bit in bits) - 2**63)
        for probe_id, bits in enumerate(bit_flips)
    ]
    index_df = table(spark, "item long", [(-(2**63),)])
    index_df = index_df.withColumn("key", explode(hasher.index_keys(col("item"))))
    matches_df = (
        table(spark, "number int, probe long", probes)
        .withColumn("key", explode(hasher.probe_keys(col("probe"))))
        .join(index_df, "key")
        .filter(hasher.is_first_hit(col("key"), col("probe").bitwiseXOR(col("item"))))
    )
    expected = [
        (probe_id,) for probe_id, bits in enumerate(bit_flips) if len(bits) <= radius
    ]
    assert_rows_equal(matches_df.select("number"), expected)
