"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

from random import Random

import pytest
from xxhash import xxh64_intdigest

from pulsemill.llm.components import connected_components
from pulsemill.llm.near_duplicates import (
    SimHashConfig,
    build_similarity_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.brute_force import group_by_key
from tests.builders import table
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    random_text,
    with_clashing_columns,
    split_words,
)


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def compute_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = (
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = (
        2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
        for bit in range(64)
    )
    return to_signed_int64(
        sum(is_set << bit for bit, is_set in enumerate(majority_bits))
    )


def find_connected_components(fingerprints, max_distance=3):
    unvisited = set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {
                other
                for other in unvisited
                if ((node ^ other) % 2**64).bit_count() <= max_distance
            }
            component += neighbours
            unvisited -= neighbours
        yield frozenset(component)


def to_node_sets(components_df):
    groups = group_by_key(collect_rows(components_df), lambda row: row[1]).values()
    return {frozenset(node for node, _ in rows) for rows in groups}


def test_groups_match_brute_force(spark, any_limits):
    rows = [(n, random_text(n % 5, 400 + n // 5)) for n in range(80)] + EDGE_CASE_ROWS
    rows += [
        (80, random_text(0, 400).replace(" ", "\n\t").replace("b", "B")),
        (81, "two words"),
    ]
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    min_doc_ids = {
        simhash: min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in group and doc_id is not None
            ),
            default=None,
        )
        for group in find_connected_components(simhash for _, simhash in fingerprints)
        for simhash in group
    }
    corpus_df = with_clashing_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )
    assert_rows_equal(
        find_near_duplicate_groups(corpus_df),
        [(*row, min_doc_ids[row[1]]) for row in fingerprints],
    )
    assert len(set(min_doc_ids.values())) < len(min_doc_ids)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 8), (3, 512), (0, 1), (5, 64)]
)
def test_splitting_oversized_buckets_preserves_connectivity(
    spark, distance, bucket_size
):
    rng = Random(7)
    fingerprints = {
        to_signed_int64(
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 7)))
        )
        for centre, flippable_bits in ((2**64 - 1, range(64)), (12345, range(50, 64)))
        for _ in range(400)
    }
    fingerprints_df = table(spark, "fingerprint long", zip(fingerprints))
    edges_df = build_similarity_edges(
        fingerprints_df, SimHashConfig(3, distance, bucket_size)
    )
    expected = {
        group
        for group in find_connected_components(fingerprints, distance)
        if len(group) > 1
    }
    assert to_node_sets(connected_components(edges_df)) == expected


def test_connects_chain_and_star_graphs_across_partitions(spark):
    chain, star = range(-2000, 0), range(1, 2000)
    edges = [*zip(chain, chain[1:]), *((star[-1], node) for node in star)]
    edges_df = table(spark, "left long, right long", edges * 2).repartition(16)
    assert to_node_sets(connected_components(edges_df)) == {
        frozenset(chain),
        frozenset(star),
    }


def test_deduplication_keeps_exactly_one_row_per_group(spark, any_limits):
    text_a, text_b, text_c = (random_text(seed, 50) for seed in "abc")
    unique_rows = [
        (2, text_a),
        (3, text_b),
        (None, text_c),
        (4, None),
        (2, "same id, other text"),
    ]
    duplicate_rows = [
        (5, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (6, " "),
    ]
    corpus_df = with_clashing_columns(
        documents(spark, duplicate_rows + unique_rows), "component", "is_first"
    )
    expected_df = with_clashing_columns(
        documents(spark, unique_rows), "component", "is_first"
    )
    assert_rows_equal(drop_near_duplicates(corpus_df), collect_rows(expected_df))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_rejects_bucket_size_too_small_to_split():
    with pytest.raises(ValueError):
        SimHashConfig(bucket_size=7)
