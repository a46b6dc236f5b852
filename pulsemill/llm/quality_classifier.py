"""A quality classifier trained without negative examples, using positive-unlabelled (PU) learning.

The corpus is treated as a mixture of high-quality (positive) and low-quality (negative) texts, and
the trusted documents as a sample of the positives. The class prior comes from best bin estimation
(Garg et al., 2021). A linear model then minimises the non-negative PU risk (Kiryo et al., 2017).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, floor, lit, tanh

from pulsemill.llm.logistic import fit_logistic, sigmoid, add_intercept
from pulsemill.llm.samples import bounded_sample
from pulsemill.llm.text_features import FEATURES, text_features
from pulsemill.skew.lookup import Lookup
from pulsemill.workspace import materialize

_SCORE_BINS = 1000
# Failure probability of the confidence bound on the estimated prior.
_CONFIDENCE_DELTA = 0.1
_ADAM_STEPS = 400
_INITIAL_LEARNING_RATE = 0.2
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over ``FEATURES``.

    Attributes:
        coefficients: One weight per feature, followed by the intercept.
        prior: Estimated fraction of high-quality texts in the training corpus.
    """

    coefficients: tuple[float, ...]
    prior: float

    @classmethod
    def fit(cls, df: DataFrame, max_examples: int = 50_000) -> "QualityModel":
        """Fit on rows of ``doc_id``, ``features`` and ``trusted``. Scans ``df`` several times.

        The coefficients are fitted on two hash-based samples of at most ``max_examples`` rows
        each: one from the trusted rows and one from all rows. The prior is estimated from all
        rows. With no trusted rows to learn from, every score is 0.5.
        """
        positives = _sample_features(df.filter("trusted"), max_examples)
        if not len(positives):
            return cls((0.0,) * (len(FEATURES) + 1), 0.5)
        unlabelled = _sample_features(df, max_examples)
        scaling = _build_standardisation_matrix(unlabelled)
        positives, unlabelled = (
            add_intercept(sample) @ scaling for sample in (positives, unlabelled)
        )
        is_trusted = np.repeat([1.0, 0.0], [len(positives), len(unlabelled)])
        discriminator_weights = fit_logistic(
            np.vstack([positives, unlabelled]), is_trusted, 0 * scaling[0]
        )
        prior = _estimate_best_bin_prior(
            df, _predict_probability(scaling @ discriminator_weights, col("features"))
        )
        coefficients = scaling @ minimise_risk(positives, unlabelled, prior)
        return cls(tuple(coefficients.tolist()), prior)

    def score(self, features: Column) -> Column:
        """Return the probability that a text is high quality, given its :func:`text_features`."""
        return _predict_probability(np.array(self.coefficients), features)


def score_quality(
    documents: DataFrame, trusted: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Return the ``doc_id``, quality ``score`` and estimated ``prior`` for each document row.

    Each text is read once, in full, and its score depends only on the text. Null texts are scored
    as empty strings. A null ``doc_id`` is never trusted, and all rows sharing a trusted ``doc_id``
    are trusted. Other columns are ignored, and empty input returns no rows.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        trusted: The ``doc_id`` of documents known to be high quality.
        max_examples: Maximum size of each of the two samples in :meth:`QualityModel.fit`.
    """
    features_df = materialize(
        documents.select("doc_id", text_features().alias("features"))
    )
    trusted_ids = (
        trusted.select("doc_id").dropna().distinct().withColumn("trusted", lit(True))
    )
    training_df = (
        Lookup.of(trusted_ids, ["doc_id"])
        .attach(features_df, "left")
        .fillna({"trusted": False})
    )
    model = QualityModel.fit(training_df, max_examples)
    score = model.score(col("features"))
    prior = lit(model.prior)
    return features_df.select("doc_id", score.alias("score"), prior.alias("prior"))


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit coefficients with Adam to minimise the non-negative PU risk under logistic loss.

    The negative-class risk is the risk on unlabelled texts minus the prior-weighted contribution
    of the positives. An estimate below zero indicates overfitting, so that step performs gradient
    ascent on this term instead.
    """
    coefficients, first_moment, second_moment = np.zeros((3, positives.shape[1]))
    for step in range(1, _ADAM_STEPS + 1):
        pos_logits = positives @ coefficients
        unlabelled_logits = unlabelled @ coefficients
        neg_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, pos_logits).mean()
        )
        neg_grad = sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled_logits)
        neg_grad -= prior * sigmoid(pos_logits) @ positives / len(pos_logits)
        pos_grad = -prior * sigmoid(-pos_logits) @ positives / len(pos_logits)
        grad = (
            pos_grad + neg_grad + _L2_PENALTY * coefficients
            if neg_risk >= 0
            else -neg_grad
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        coefficients = (
            coefficients - _INITIAL_LEARNING_RATE * (1 - step / _ADAM_STEPS) * direction
        )
    return coefficients


def _sample_features(df: DataFrame, size: int) -> np.ndarray:
    features = bounded_sample(df.select("doc_id", "features"), size).toArrow()[
        "features"
    ]
    values = features.combine_chunks().flatten().to_numpy()
    return values.astype(float).reshape(-1, len(FEATURES))


def _build_standardisation_matrix(sample: np.ndarray) -> np.ndarray:
    """Return a matrix that centres and scales feature rows that include an intercept column."""
    scale = np.maximum(sample.std(axis=0), 0.01)
    matrix = np.diag(np.append(1 / scale, 1))
    matrix[-1, :-1] = -sample.mean(axis=0) / scale
    return matrix


def _predict_probability(coefficients: np.ndarray, features: Column) -> Column:
    *weights, intercept = coefficients.tolist()
    logit = sum(
        (features[idx] * weight for idx, weight in enumerate(weights)), lit(intercept)
    )
    return 0.5 + 0.5 * tanh(logit / 2)


def _estimate_best_bin_prior(df: DataFrame, trusted_prob: Column) -> float:
    """Estimate the positive class prior with best bin estimation.

    Divides the fraction of all rows above a score threshold by the fraction of trusted rows above
    it. This ratio equals the prior when no negative example reaches the threshold. Uses the
    threshold that minimises the ratio's upper confidence bound.
    """
    bins = df.groupBy(floor(trusted_prob * _SCORE_BINS))
    counts = bins.agg(count("*"), count_if("trusted")).collect()
    tail_counts = np.array(sorted(counts, reverse=True))[:, 1:].cumsum(axis=0)
    overall_fraction, trusted_fraction = (
        tail_counts[tail_counts[:, 1] > 0] / tail_counts[-1]
    ).T
    error_margin = np.sqrt(np.log(4 / _CONFIDENCE_DELTA) / (2 * tail_counts[-1])).sum()
    best_bin = np.argmin((overall_fraction + error_margin) / trusted_fraction)
    return float(overall_fraction[best_bin] / trusted_fraction[best_bin])
