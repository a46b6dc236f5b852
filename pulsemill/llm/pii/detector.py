"""PII detection: score regex candidates with boosted trees and apply calibrated thresholds."""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from pulsemill.llm.batches import Batches, map_text_batches, apply_text_udf
from pulsemill.llm.columns import nest_row, unnest_row, sanitize_text
from pulsemill.llm.logistic import fit_logistic, sigmoid, add_intercept
from pulsemill.llm.pii.boosting import BoostedTrees
from pulsemill.llm.pii.candidates import (
    PII_TYPES,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_high_confidence_spans,
    in_text_order,
)
from pulsemill.llm.pii.features import extract_span_features
from pulsemill.llm.samples import bounded_sample

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, chance: double, certain: boolean>>"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "chance": pa.float64(),
    "certain": pa.bool_(),
}
_CANDIDATE_BATCH_SIZE = 10_000
_THRESHOLDS = np.arange(0.2, 0.85, 0.05)
# Labels for unassigned and high-confidence characters. Candidates use their PII_TYPES index.
_FREE, _CERTAIN = -1, -2


@dataclass(frozen=True)
class PiiDetector:
    """Detects and redacts the ``PII_TYPES`` in text.

    Attributes:
        trees: Classifier for candidate spans.
        calibration: Slope and intercept that convert classifier margins to log-odds.
        thresholds: Minimum probability for accepting a candidate, per PII type.
    """

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        max_candidates: int = 50_000,
        recall_weight: float = 2.0,
    ) -> "PiiDetector":
        """Fit the trees on three quarters of the texts and calibrate on the held-out quarter.

        Args:
            annotated: Rows with ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).
            max_candidates: Maximum size of the hash-based candidate sample.
            recall_weight: Cost of a false negative relative to a false positive.

        Raises:
            ValueError: If the training or calibration split has no candidates.
        """
        texts = annotated.select(sanitize_text().alias("text"), "spans")
        schema = "kind string, features array<float>, is_true boolean, draw long"
        candidates = map_text_batches(
            texts.withColumn("draw", xxhash64("text")), _label_candidates, schema
        )
        sample = bounded_sample(candidates, max_candidates).toArrow()
        held_out = sample["draw"].to_numpy() % 4 == 0
        if held_out.all() or not held_out.any():
            raise ValueError(
                "The annotated texts hold too few candidate spans to learn from."
            )
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(sample), -1)
        )
        labels = sample["is_true"].to_numpy()
        kinds = sample["kind"].to_numpy()[held_out]
        trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
        margins = add_intercept(trees.margins(features[held_out]))
        held_out_labels = labels[held_out]
        calibration = fit_logistic(margins, held_out_labels, prior=np.array([1.0, 0.0]))
        probs = sigmoid(margins @ calibration)
        thresholds = {
            kind: _find_min_cost_threshold(
                probs[kinds == kind], held_out_labels[kinds == kind], recall_weight
            )
            for kind in PII_TYPES
        }
        return cls(trees, calibration, thresholds)

    def find(self, documents: DataFrame) -> DataFrame:
        """Add a ``pii`` column with the spans detected in each full text, without a shuffle.

        Spans are sorted by start offset, then type. Each has a ``kind``, ``start`` and ``end``
        offsets in code points, a probability (``chance``), and a ``certain`` flag for
        high-confidence format matches. High-confidence spans are always kept and may overlap.

        Candidates are selected by descending probability, longest first on ties. A candidate that
        overlaps a selected span is dropped, unless it contains that span and the span is
        high-confidence or of another type. This way a key is detected in full even if its digits
        also match a card number.

        Null or empty texts have no spans. All rows are returned, including duplicates, and any
        existing ``pii`` column is overwritten.
        """

        def detect_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self._spans(texts), pa.list_(pa.struct(_SPAN_FIELDS)))

        return unnest_row(
            nest_row(
                documents, apply_text_udf(detect_batch, _SPANS_SCHEMA).alias("pii")
            ),
            "pii",
        )

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each span that :meth:`find` detects in ``text`` with its type, e.g. ``[EMAIL]``.

        Overlapping spans are merged into one placeholder with the first span's type. Texts without
        spans (including nulls) and all other columns are unchanged.
        """

        def redact_batch(texts: pa.Array) -> pa.Array:
            detections = zip(texts, self._spans(texts))
            redacted = [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in detections
            ]
            return pa.array(redacted, pa.string())

        return documents.withColumn(
            "text", coalesce(apply_text_udf(redact_batch, "string"), "text")
        )

    def _spans(self, texts: pa.Array) -> list[list[tuple]]:
        matched_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        matched_texts = dict(
            zip(matched_indices.to_pylist(), texts.take(matched_indices).to_pylist())
        )
        candidate_probs = {idx: {} for idx in matched_texts}
        candidates = (
            (idx, span)
            for idx, text in matched_texts.items()
            for span in find_candidate_spans(text)
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            features = np.array(
                [
                    extract_span_features(matched_texts[idx], span)
                    for idx, span in batch
                ],
                np.float32,
            )
            probs = sigmoid(
                add_intercept(self.trees.margins(features)) @ self.calibration
            )
            for (idx, span), prob in zip(batch, probs.tolist()):
                if prob >= self.thresholds[span.kind]:
                    candidate_probs[idx][span] = prob
        return [
            (
                _select_spans(matched_texts[idx], candidate_probs[idx])
                if idx in matched_texts
                else []
            )
            for idx in range(len(texts))
        ]


def _label_candidates(batches: Batches) -> Batches:
    features_type = pa.list_(pa.float32())
    fields = {
        "kind": pa.string(),
        "features": features_type,
        "is_true": pa.bool_(),
        "draw": pa.int64(),
    }
    for batch in batches:
        rows = []
        for text, spans, text_hash in zip(*batch.to_pydict().values()):
            true_spans = {
                Span(span["kind"], span["start"], span["end"]) for span in spans or ()
            }
            rows += [
                (
                    span.kind,
                    np.array(extract_span_features(text, span), np.float32),
                    span in true_spans,
                    text_hash,
                )
                for span in find_candidate_spans(text)
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold with the lowest misclassification cost, taking the middle one on ties."""
    predicted = probs >= _THRESHOLDS[:, None]
    costs = recall_weight * (labels & ~predicted).sum(axis=1) + (
        predicted & ~labels
    ).sum(axis=1)
    best_thresholds = _THRESHOLDS[costs == costs.min()]
    return float(best_thresholds[len(best_thresholds) // 2])


def _select_spans(text: str, candidate_probs: dict[Span, float]) -> list[tuple]:
    selected = {span: (1.0, True) for span in find_high_confidence_spans(text)}
    char_labels = np.full(len(text), _FREE, np.int8)
    is_inside_span = np.zeros(len(text) + 1, bool)

    def mark_span(span: Span, label: int) -> None:
        char_labels[span.start : span.end] = label
        is_inside_span[span.start + 1 : span.end] = True

    for span in selected:
        mark_span(span, _CERTAIN)
    for span in sorted(
        candidate_probs,
        key=lambda span: (-candidate_probs[span], span.start - span.end),
    ):
        kind_idx = PII_TYPES.index(span.kind)
        existing_labels = char_labels[span.start : span.end]
        splits_span = is_inside_span[span.start] or is_inside_span[span.end]
        if (
            not splits_span
            and _FREE in existing_labels
            and kind_idx not in existing_labels
        ):
            mark_span(span, kind_idx)
            selected[span] = candidate_probs[span], False
    return [(*span, *selected[span]) for span in sorted(selected, key=in_text_order)]


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, offset = [], 0
    for kind, start, end, *_ in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join(parts) + text[offset:]
