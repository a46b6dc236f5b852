"""A word unigram model with add-one smoothing, used as a baseline for other language models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, zeroifnull

from pulsemill.llm.batches import Words
from pulsemill.llm.scoring import CountModel

_END_OF_TEXT = 0


def word_unigram_model() -> CountModel:
    """Build a unigram model over 64-bit hashes of ASCII-lowercased words and an end-of-text token.

    Given ``N`` training tokens and vocabulary size ``V``, a token with training count ``c`` has
    probability ``(c + 1) / (N + V + 1)``. The value columns are ``n_tokens``, ``n_known``
    (``c > 0``) and ``base_score``, the log10 probability.
    """
    return CountModel(_tokenize, _score_unigrams)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return (
        np.insert(words.hashes(), words.counts.cumsum(), _END_OF_TEXT),
        words.counts + 1,
    )


def _score_unigrams(counts: DataFrame) -> DataFrame:
    training_count = col("trained")
    total_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum(training_count)), count_if(training_count > 0)
    ).first()
    return counts.select(
        "unit",
        "seen",
        lit(1).cast("long").alias("n_tokens"),
        (training_count > 0).cast("long").alias("n_known"),
        log10((training_count + 1) / (total_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )
