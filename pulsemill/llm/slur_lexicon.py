"""Learn a lexicon of slur words and stems from documents labelled toxic or clean."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, tanh, when

from pulsemill.llm.batches import (
    Batches,
    Words,
    map_text_batches,
    texts_to_bytes,
    bytes_to_texts,
)

_CLAUSE_ENDS = list(b".!?;\n")
_STEM_LENGTH = 5
# Priors: the number of terms per slur, and the fraction of a slur's occurrences that are toxic.
_TERMS_PER_SLUR = 1000
_MIN_TOXIC_FRACTION = 0.9
_MIN_WEIGHT = 0.2


@dataclass(frozen=True)
class Clauses:
    """Texts split into clauses and words, lowercased and stripped of punctuation.

    Attributes:
        values: The clause strings.
        owner: The source text index of each clause.
        words: The words of the clauses.
    """

    values: pa.Array
    owner: np.ndarray
    words: Words

    @classmethod
    def of(cls, texts: pa.Array) -> "Clauses":
        """Split on sentence punctuation and newlines; drop apostrophes and format characters."""
        texts = pc.replace_substring_regex(pc.utf8_lower(texts), r"['’\p{Cf}]", "")
        texts = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", " ")
        data, text_offsets = texts_to_bytes(texts)
        offsets = np.union1d(
            text_offsets, np.flatnonzero(np.isin(data, _CLAUSE_ENDS)) + 1
        )
        translation_table = bytes(
            byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
        )
        clauses = bytes_to_texts(
            np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
            offsets,
        )
        return cls(
            clauses,
            text_offsets.searchsorted(offsets[:-1], "right") - 1,
            Words.of(clauses),
        )

    @property
    def text_of_word(self) -> np.ndarray:
        """The source text index of each word."""
        return self.owner[self.words.owner]


def get_word_and_stem_terms(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return both lexicon keys for each word: the word itself and its stem, such as ``idiot*``."""
    stems = pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH)
    return words, pc.utf8_replace_slice(stems, _STEM_LENGTH, _STEM_LENGTH, "*")


def learn_slurs(examples: DataFrame, max_terms: int = 50_000) -> dict[str, float]:
    """Return the most likely slurs in ``examples`` (``text``, ``toxic``), weighted by probability.

    The first pass finds terms that occur mostly in toxic texts. The second counts their distinct
    contexts, where a context is the two words before a word's first occurrence in a text. Rare
    words in a heavily duplicated toxic text therefore count only once. The result is empty if
    none or nearly all of the text is toxic.
    """
    toxic = col("toxic")
    clean = col("clean")
    log_odds_desc = col("log_odds").desc()
    toxic_bytes, total_bytes = examples.agg(
        F.sum(when(toxic, octet_length("text"))), F.sum(octet_length("text"))
    ).first()
    if not toxic_bytes or toxic_bytes / total_bytes >= _MIN_TOXIC_FRACTION:
        return {}
    base_rate = toxic_bytes / total_bytes
    log_odds = (
        toxic * math.log(_MIN_TOXIC_FRACTION / base_rate)
        + clean * math.log((1 - _MIN_TOXIC_FRACTION) / (1 - base_rate))
        - math.log(_TERMS_PER_SLUR)
    )
    weight = F.round((0.5 + 0.5 * tanh(log_odds / 2)) * toxic / (toxic + clean), 6)

    def collect_top_terms(occurrences: DataFrame) -> pa.Table:
        counts = occurrences.groupBy("term").agg(
            F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
        )
        scored = counts.select(
            "term", weight.alias("weight"), log_odds.alias("log_odds")
        )
        likely_slurs = scored.where(col("weight") >= _MIN_WEIGHT)
        return likely_slurs.orderBy(log_odds_desc, "term").limit(max_terms).toArrow()

    schema = "term string, toxic long, clean long"
    candidates = collect_top_terms(map_text_batches(examples, _count_terms, schema))[
        "term"
    ]
    extract_contexts = partial(_extract_term_contexts, candidates=candidates)
    slurs = collect_top_terms(
        map_text_batches(
            examples, extract_contexts, f"{schema}, context long"
        ).distinct()
    )
    return dict(zip(slurs["term"].to_pylist(), slurs["weight"].to_pylist()))


def _find_first_occurrences(
    clauses: Clauses, selection: np.ndarray | slice, word_ids: np.ndarray
) -> np.ndarray:
    """Return the batch-wide position of each selected word's first occurrence in each text."""
    positions = np.arange(len(word_ids))[selection]
    text_word_keys = (clauses.text_of_word[positions] << 32) | word_ids[positions]
    return positions[~pd.Index(text_word_keys).duplicated()]


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        clauses = Clauses.of(batch["text"])
        vocabulary, word_ids = clauses.words.encoded()
        positions = _find_first_occurrences(clauses, slice(None), word_ids)
        toxic_counts = np.bincount(
            word_ids[positions], _get_word_labels(batch, clauses, positions)
        ).astype(np.int64)
        clean_counts = np.bincount(word_ids[positions]) - toxic_counts
        for terms in get_word_and_stem_terms(vocabulary.cast(pa.string())):
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
            )


def _extract_term_contexts(batches: Batches, candidates: pa.ChunkedArray) -> Batches:
    for batch in batches:
        clauses = Clauses.of(batch["text"])
        (vocabulary, word_ids), contexts = clauses.words.encoded(), _hash_contexts(
            clauses
        )
        for terms in get_word_and_stem_terms(vocabulary.cast(pa.string())):
            is_candidate = pc.is_in(terms, candidates).to_numpy(zero_copy_only=False)
            positions = _find_first_occurrences(
                clauses, is_candidate[word_ids], word_ids
            )
            labels = _get_word_labels(batch, clauses, positions)
            counts = {
                "toxic": labels,
                "clean": 1 - labels,
                "context": contexts[positions],
            }
            yield pa.record_batch({"term": terms.take(word_ids[positions]), **counts})


def _get_word_labels(
    batch: pa.RecordBatch, clauses: Clauses, positions: np.ndarray
) -> np.ndarray:
    return batch["toxic"].cast(pa.int64()).to_numpy()[clauses.text_of_word[positions]]


def _hash_contexts(clauses: Clauses) -> np.ndarray:
    """Hash the two words that precede each word in the same text."""
    hashes = clauses.words.hashes()
    text_indices = clauses.text_of_word
    contexts = np.zeros_like(hashes)
    for lag in (1, 2):
        contexts[lag:] = 31 * contexts[lag:] + hashes[:-lag] * (
            text_indices[lag:] == text_indices[:-lag]
        )
    return contexts
