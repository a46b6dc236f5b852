"""Writing-style features for any language with whitespace-delimited words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from pulsemill.llm.batches import (
    Words,
    sizes_to_offsets,
    build_list_array,
    apply_text_udf,
    texts_to_bytes,
)

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops_and_commas": ".,;:",
    "exclamations": "!?",
    "quotes_and_brackets": "\"'()[]{}",
    "separators": "|/\\_-=~",
    "symbols": "#$%&*+<>@^`",
    "line_breaks": "\n",
}
FEATURES = (
    *_BYTE_CLASSES,
    "shortness",
    "word_bytes",
    "short_words",
    "long_words",
    "words_without_letters",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
)


def text_features() -> Column:
    """Compute ``FEATURES`` from the untruncated ``text`` column; each is between 0 and 1."""
    return apply_text_udf(_compute_features, "array<float>")


def _compute_features(texts: pa.Array) -> pa.Array:
    columns = [
        *_byte_class_fractions(texts),
        *_compute_word_stats(texts),
        _duplicate_line_fraction(texts),
    ]
    matrix = np.column_stack(columns).astype(np.float32)
    return build_list_array(matrix.ravel(), np.full(len(texts), len(FEATURES)))


def _byte_class_fractions(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = texts_to_bytes(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    sizes = np.maximum(np.diff(offsets), 1)
    return [
        counts[:, list(chars.encode())].sum(axis=1) / sizes
        for chars in _BYTE_CLASSES.values()
    ]


def _compute_word_stats(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    vocabulary, word_ids = words.encoded()
    text_indices = words.owner
    totals = np.maximum(words.counts, 1)

    def mean_per_text(
        values: np.ndarray, indices: np.ndarray = text_indices
    ) -> np.ndarray:
        return np.bincount(indices, values, len(texts)) / totals

    sizes = pc.binary_length(vocabulary).to_numpy()[word_ids]
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    term_text_indices, term_counts = _count_codes_per_text(text_indices, word_ids)
    max_repeats = np.zeros(len(texts))
    np.maximum.at(max_repeats, term_text_indices, term_counts - 1.0)
    positions = (
        np.arange(len(text_indices)) - sizes_to_offsets(words.counts)[text_indices]
    )
    lag1_ids = np.roll(word_ids, 1)
    lag2_ids = np.roll(word_ids, 2)
    trigrams = (word_ids.astype(np.int64) * 1_000_003 + lag1_ids) * 1_000_003 + lag2_ids
    trigram_text_indices, trigram_counts = _count_codes_per_text(
        text_indices[positions >= 2], trigrams[positions >= 2]
    )
    return [
        1 / np.sqrt(totals),
        mean_per_text(np.minimum(sizes, 20) / 20),
        mean_per_text((sizes <= 3) & has_letter[word_ids]),
        mean_per_text(sizes > 20),
        mean_per_text(~has_letter[word_ids]),
        max_repeats / totals,
        mean_per_text((positions >= 1) & (word_ids == lag1_ids)),
        mean_per_text(trigram_counts - 1, trigram_text_indices),
    ]


def _duplicate_line_fraction(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_nonempty = pc.binary_length(lines.flatten()).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines).to_numpy()[is_nonempty]
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()[is_nonempty]
    line_text_indices, line_counts = _count_codes_per_text(text_indices, line_ids)
    totals = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
    return np.bincount(line_text_indices, line_counts - 1, len(texts)) / totals


def _count_codes_per_text(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group by text and the low 44 bits of the code; return each group's text index and count."""
    pairs, counts = np.unique(
        (text_indices << 44) | (codes.astype(np.int64) % 2**44), return_counts=True
    )
    return pairs >> 44, counts
