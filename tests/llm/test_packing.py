"""Tests that sequence packing includes every token exactly once in a near-minimal number of sequences."""

import math
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from pulsemill.llm.packing import assemble_sequences, pack_pieces
from pulsemill.llm.packing_plan import (
    best_fit_decreasing,
    plan_sequences,
    solve_relaxation,
)
from pulsemill.llm.pieces import tokenize_into_pieces
from tests.brute_force import group_by_key
from tests.builders import table
from tests.comparison import assert_rows_equal, collect_records, collect_rows
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)


def get_tokenizer_path(name="word_bpe_49k"):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def count_pieces(plan):
    counts = Counter()
    for pattern, num_sequences in plan.items():
        counts.update({length: copies * num_sequences for length, copies in pattern})
    return counts


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    edge_case_text = "It's ΟΔΟΣ we'LL a<|endoftext|>b \u0301x 12.5% a\u3000b"
    rows = [
        (1, "a " * 62 + "a"),
        (2, "a " * 63 + "a"),
        (3, edge_case_text),
        *EDGE_CASE_ROWS,
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        pieces = (
            token_ids[start : start + 64] for start in range(0, len(token_ids), 64)
        )
        expected += [
            (doc_id, n, 64 * n, len(piece), piece.tobytes())
            for n, piece in enumerate(pieces)
        ]
    corpus_df = with_clashing_columns(documents(spark, rows), "ids", "length")
    assert_rows_equal(
        tokenize_into_pieces(corpus_df, get_tokenizer_path(name), 64, by_word=by_word),
        expected,
    )


def test_sequences_are_contiguous_and_unpack_to_original_pieces(spark):
    rows = (
        [(n, random_text(n, n % 70)) for n in range(400)]
        + [(7, "copy")] * 200
        + EDGE_CASE_ROWS
    )
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(), 64, by_word=True
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df, "offset", "before"), 64)
    unpacked, sequences = [], collect_records(assemble_sequences(packed_df))
    for sequence in sequences:
        token_ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(token_ids) <= 64
        pieces = (
            piece.tobytes() for piece in np.split(token_ids, sequence["offsets"][1:])
        )
        unpacked += zip(sequence["doc_ids"], pieces)
    assert_rows_equal(unpacked, collect_rows(pieces_df.select("doc_id", "ids")))
    assert (
        len(sequences)
        <= math.ceil(sum(len(token_ids) for _, token_ids in unpacked) / 4 / 64) + 1
    )


def test_null_and_zero_length_pieces_are_unassigned(spark):
    packed_rows = collect_rows(
        pack_pieces(table(spark, "length int", zip([None, 0, 3, 5, 3, 5, 8])), 8)
    )
    sequences = group_by_key(packed_rows, lambda row: row[1])
    assert_rows_equal(sequences.pop(None), [(None, None, None), (0, None, None)])
    assert len(sequences) == 3
    for rows in sequences.values():
        lengths, _, offsets = zip(*sorted(rows, key=lambda row: row[2]))
        assert [*offsets, 8] == list(accumulate(lengths, initial=0))


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(ValueError):
        pack_pieces(table(spark, "length long", [(2**40,)]), 8)


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), get_tokenizer_path())
        ).collect()
        == []
    )


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    strategies.dictionaries(strategies.integers(1, 40), strategies.integers(1, 10**11))
)
def test_plan_preserves_piece_counts(counts):
    demand = np.array([counts.get(length, 0) for length in range(41)])
    plan = plan_sequences(demand)
    assert count_pieces(plan) == counts
    assert all(
        sum(length * copies for length, copies in pattern) <= 40 for pattern in plan
    )
    assert plan.total() <= 1.001 * best_fit_decreasing(demand, {}).total() + 1


def test_lp_plan_is_near_optimal_on_best_fit_decreasing_worst_case():
    demand = (
        np.bincount([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, minlength=101) * 1000
    )
    assert best_fit_decreasing(demand, {}).total() == 11_000
    assert sum(solve_relaxation(demand).values()) == pytest.approx(9000, rel=0.002)
    assert plan_sequences(demand).total() <= 9020
