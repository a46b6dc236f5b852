"""Tests for the positive-unlabeled quality classifier. Low-quality texts are synthetically corrupted prose."""

from random import Random

import numpy as np
import pytest

from pulsemill.llm.logistic import sigmoid, add_intercept
from pulsemill.llm.quality_classifier import minimise_risk, score_quality
from tests.builders import table
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)

TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text[:20] * 30,
)


def ids(spark, values):
    return table(spark, "doc_id long", zip(values))


def build_labeled_corpus(good_share):
    rng = Random(1)
    texts = [random_text(n, rng.randint(30, 120)) for n in range(1500)]
    is_good = [rng.random() < good_share for _ in texts]
    texts = [
        text if good else rng.choice(TEXT_CORRUPTIONS)(text)
        for text, good in zip(texts, is_good)
    ]
    return list(enumerate(texts)), is_good


@pytest.mark.parametrize(("good_share", "max_examples"), [(0.3, 50_000), (0.8, 400)])
def test_estimates_class_prior_and_classifies_unlabeled_documents(
    spark, good_share, max_examples
):
    rows, is_good = build_labeled_corpus(good_share)
    trusted_ids_df = ids(spark, [n for n in range(1000) if is_good[n]])
    scores = collect_rows(
        score_quality(documents(spark, rows), trusted_ids_df, max_examples)
    )
    assert scores[0][2] == pytest.approx(good_share, abs=0.06)
    assert (
        np.mean([(score >= 0.7) == is_good[n] for n, score, _ in scores if n >= 1000])
        > 0.95
    )


def test_minimise_risk_recovers_true_posterior():
    rng = np.random.default_rng(0)
    positives = rng.normal(1, 1, 60_000)
    negatives = rng.normal(-1, 1, 20_000)
    unlabeled = np.concatenate([positives[:20_000], negatives])
    coefficients = minimise_risk(
        add_intercept(positives[20_000:]), add_intercept(unlabeled), 0.5
    )
    points = np.array([-1.0, 0.0, 1.0])
    posterior = sigmoid(add_intercept(points) @ coefficients)
    assert posterior == pytest.approx(sigmoid(2 * points), abs=0.03)


def test_edge_case_scores_depend_only_on_text(spark, any_limits):
    rows = build_labeled_corpus(0.7)[0][:200] + EDGE_CASE_ROWS
    corpus_df = with_clashing_columns(
        documents(spark, rows), "features", "trusted", "score"
    )
    scores = collect_rows(
        score_quality(corpus_df, ids(spark, [None, 1, 1, 4, 9006, 777_777]))
    )
    assert_rows_equal([row[:1] for row in scores], [row[:1] for row in rows])
    assert all(0 <= score <= 1 for _, score, _ in scores)
    assert len({score for doc_id, score, _ in scores if doc_id in (9001, 9002)}) == 1


def test_handles_empty_tables(spark):
    assert_rows_equal(
        score_quality(documents(spark, [(1, "text")]), ids(spark, [])), [(1, 0.5, 0.5)]
    )
    assert score_quality(documents(spark, []), ids(spark, [1])).isEmpty()
