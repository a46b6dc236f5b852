"""Tests for language model scores against sequential context tree weighting and plain unigram counts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from pulsemill.llm.context_tree import BOUNDARY, context_tree_model
from pulsemill.llm.scoring import score_corpus
from pulsemill.llm.unigrams import word_unigram_model
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    random_text,
    with_clashing_columns,
    split_words,
)


class ReferenceContextTree:
    """Bit-by-bit reference implementation of context tree weighting (CTW).

    Each node stores two bit counts, its log Krichevsky-Trofimov (KT) estimate, the sum of its
    children's weighted log probabilities, and its own weighted log probability.
    """

    def __init__(self, depth):
        self.depth = depth
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0, 0.0))

    def read(self, text, learn):
        data = (
            bytes([BOUNDARY] * self.depth) + (text or "").encode() + bytes([BOUNDARY])
        )
        steps = (
            (
                data[i - self.depth : i],
                f"{data[i]:08b}"[:bit_index],
                data[i] >> (7 - bit_index) & 1,
            )
            for i in range(self.depth, len(data))
            for bit_index in range(8)
        )
        return sum(self._step(*step, learn) for step in steps) / math.log(10)

    def _step(self, context, prefix, bit, learn):
        """Return the change in the root's weighted log probability from observing ``bit``."""
        delta = None
        for start in range(self.depth + 1):
            *counts, log_kt, log_children, old_log_prob = self.nodes[
                context[start:], prefix
            ]
            log_kt += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            counts[bit] += 1
            log_children += delta or 0
            new_log_prob = (
                log_kt
                if delta is None
                else np.logaddexp(log_kt, log_children).item() - math.log(2)
            )
            delta = new_log_prob - old_log_prob
            if learn:
                self.nodes[context[start:], prefix] = (
                    *counts,
                    log_kt,
                    log_children,
                    new_log_prob,
                )
        return delta


def is_training(doc_id):
    return doc_id is not None and doc_id % 3 != 0


def score_documents(spark, rows, *models, **options):
    corpus_df = with_clashing_columns(
        documents(spark, rows), "score", "training", "rare", "unit"
    )
    return score_corpus(corpus_df, col("doc_id") % 3 != 0, models, **options)


@pytest.mark.parametrize(("depth", "broadcast_units"), [(2, 0), (4, 50), (6, 2**20)])
def test_context_tree_scores_match_sequential_reference(spark, depth, broadcast_units):
    rows = (
        [(n, random_text(n, 25)) for n in range(9)]
        + EDGE_CASE_ROWS[:-1]
        + [(9, "Never seen: 🜁")]
    )
    tree = ReferenceContextTree(depth)
    for doc_id, text in rows:
        if is_training(doc_id):
            tree.read(text, learn=True)
    expected = [
        (
            doc_id,
            is_training(doc_id),
            tree.read(text, learn=False),
            len((text or "").encode()) + 1,
        )
        for doc_id, text in rows
    ]
    scores = score_documents(
        spark, rows, context_tree_model(depth), broadcast_units=broadcast_units
    )
    assert_rows_equal(scores.documents, expected)


@pytest.mark.parametrize("broadcast_units", [0, 20, 2**20])
def test_unigram_scores_match_reference_counts(spark, broadcast_units):
    rows = [(n, random_text(n, 40).title()) for n in range(30)] + EDGE_CASE_ROWS
    tokenized_docs = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            is_training(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]
    scores = score_documents(
        spark, rows, word_unigram_model(), broadcast_units=broadcast_units
    )
    assert_rows_equal(scores.documents, expected)
    assert scores.trained_units == [counts.total()]


def test_held_out_text_needs_fewer_bits_per_byte_than_reversed_text(spark):
    rows = [
        (1, random_text(1, 500_000)),
        (0, random_text(0, 500)),
        (3, random_text(0, 500)[::-1]),
    ]
    scores_df = score_documents(
        spark, rows, word_unigram_model(), context_tree_model()
    ).documents
    bit_rates = dict(
        collect_rows(scores_df.selectExpr("doc_id", "-score * log2(10) / n_symbols"))
    )
    assert (
        bit_rates[0] == pytest.approx(bit_rates[1], rel=0.05)
        and bit_rates[0] < 2
        and bit_rates[3] > 5
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores = score_documents(
        spark, [(0, "abc")], word_unigram_model(), context_tree_model()
    )
    assert_rows_equal(
        scores.documents, [(0, False, 2, 0, 0.0, -4 * math.log10(256), 4)]
    )


def test_empty_input_returns_no_scores(spark):
    scores = score_documents(spark, [], word_unigram_model(), context_tree_model())
    assert scores.documents.isEmpty() and scores.trained_units == [0, 0]
