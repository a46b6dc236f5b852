"""Toxicity scoring based on clauses matched by a weighted finite-state grammar."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, least, lit, log1p, tanh

from pulsemill.functions.rows import evaluate_once
from pulsemill.llm.batches import build_list_array, apply_text_udf
from pulsemill.llm.clause_grammar import WORDS_BY_SYMBOL, Grammar, Symbol
from pulsemill.llm.columns import (
    DOCUMENT_KEY,
    nest_row,
    document_key,
    unnest_row,
    sanitize_text,
)
from pulsemill.llm.logistic import fit_logistic
from pulsemill.llm.samples import bounded_sample
from pulsemill.llm.slur_lexicon import Clauses, learn_slurs, get_word_and_stem_terms
from pulsemill.workspace import materialize

_MATCHES_SCHEMA = (
    "weight double, n_words long, clauses array<struct<words: string, weight: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned parameters for the grammar. The default uses only its built-in English vocabulary.

    Attributes:
        slurs: Weights of additional slurs, keyed by word or by stem, such as ``idiot*``.
        coefficients: Logistic regression coefficients for match weight, length and intercept.
            By default one untargeted slur scores below 0.5; two, or a targeted one, score above.
    """

    slurs: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, float, float] = (5.0, 0.0, -4.0)

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = 100_000
    ) -> "ToxicityModel":
        """Learn slurs and calibrate the score on at most ``max_examples`` labelled documents.

        ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Examples are sampled by hash. Null IDs
        and labels are ignored, and an ID with conflicting labels is toxic. One text is used per
        ID, and identical texts are deduplicated. With no examples, the default model is returned.
        """
        examples = _build_training_examples(documents, labels, max_examples)
        model = cls(learn_slurs(examples))
        features_and_label = array(
            *_feature_columns(col("matches")), col("toxic").cast("double")
        )
        rows = (
            examples.withColumn("matches", model._matches())
            .select(features_and_label)
            .toArrow()[0]
        )
        matrix = (
            rows.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(model.coefficients) + 1)
        )
        coefficients = fit_logistic(
            matrix[:, :-1], matrix[:, -1], np.array(model.coefficients)
        )
        return replace(model, coefficients=tuple(coefficients.round(6).tolist()))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``toxicity`` (0 to 1) and weighted ``toxic_clauses``, computed over the full text.

        Scoring reads only the text column and requires no shuffle. Null text is treated as empty,
        so it matches no clause and gets the lowest score. All rows are returned, including
        duplicates, and the new columns overwrite existing columns of the same name.
        """
        matches = col("matches")
        logit_terms = (
            feature * coef
            for feature, coef in zip(_feature_columns(matches), self.coefficients)
        )
        output_columns = {
            "toxicity": 0.5 + 0.5 * tanh(sum(logit_terms) / 2),
            "toxic_clauses": matches["clauses"],
        }
        matched = nest_row(documents, self._matches().alias("matches"))
        return unnest_row(matched.withColumns(output_columns), *output_columns)

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``documents`` with toxicity below ``threshold``, unchanged."""
        scored = self.score(nest_row(documents, col("text")))
        return unnest_row(scored.filter(col("toxicity") < threshold))

    def _matches(self) -> Column:
        entries = {term: (Symbol.SLUR, weight) for term, weight in self.slurs.items()}
        entries |= {
            word: (symbol, 1.0)
            for symbol, words in WORDS_BY_SYMBOL.items()
            for word in words.split()
        }
        # The last entry is the fallback for out-of-vocabulary words.
        symbols, weights = map(np.array, zip(*entries.values(), (Symbol.OTHER, 0.0)))
        lexicon = pa.array(entries, pa.large_string()), symbols, weights
        return evaluate_once(
            apply_text_udf(
                partial(_match_texts, Grammar.compose(), *lexicon), _MATCHES_SCHEMA
            )
        )


def _feature_columns(matches: Column) -> list[Column]:
    """Build the features. Length applies only with a match: long texts have more chance matches."""
    weight = matches["weight"]
    length = least(weight, lit(1.0)) * log1p(matches["n_words"] / 1000)
    return [log1p(weight), length, lit(1.0)]


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", (col("toxic") == 1).alias("toxic")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = bounded_sample(doc_labels, max_examples)
    # Both broadcast tables have at most one row per sampled ID.
    texts = documents.select(*document_key(), sanitize_text().alias("text"))
    sample = materialize(texts.join(broadcast(sampled_labels), "doc_id"))
    selected_keys = materialize(
        sample.groupBy("doc_id", "toxic")
        .agg(F.min("text_hash").alias("text_hash"), count("*").alias("rows"))
        .groupBy("text_hash")
        .agg(*(F.max(name).alias(name) for name in ("doc_id", "toxic", "rows")))
    )
    # Only duplicated rows need their text shuffled for deduplication.
    unique_rows, duplicate_rows = (
        sample.drop("toxic").join(
            broadcast(selected_keys.filter(condition)), list(DOCUMENT_KEY)
        )
        for condition in ("rows = 1", "rows > 1")
    )
    return unique_rows.union(duplicate_rows.distinct()).select("text", "toxic")


def _match_texts(
    grammar: Grammar,
    terms: pa.Array,
    symbols: np.ndarray,
    weights: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    clauses = Clauses.of(texts)
    vocabulary, word_ids = clauses.words.encoded()
    term_indices = pc.coalesce(
        *(pc.index_in(keys, terms) for keys in get_word_and_stem_terms(vocabulary))
    )
    entry_indices = term_indices.fill_null(-1).to_numpy()[word_ids]
    clause_indices = clauses.words.owner
    # Only a slur or a harm verb can start a match, so skip clauses that contain neither.
    can_match = np.zeros(len(clauses.owner), bool)
    can_match[
        clause_indices[np.isin(symbols, [Symbol.SLUR, Symbol.HARM])[entry_indices]]
    ] = True
    entry_indices = entry_indices[can_match[clause_indices]]
    clause_indices = clause_indices[can_match[clause_indices]]
    word_weights = weights[entry_indices] * grammar.weigh(
        symbols[entry_indices], clause_indices
    )
    clause_weights = np.bincount(
        clause_indices, word_weights, len(clauses.owner)
    ).astype(float)
    matched_indices = np.flatnonzero(clause_weights)
    words = pc.ascii_trim_whitespace(clauses.values.take(matched_indices)).cast(
        pa.string()
    )
    matches = pa.StructArray.from_arrays(
        [words, clause_weights[matched_indices]], ["words", "weight"]
    )
    columns = {
        "weight": np.bincount(clauses.owner, clause_weights, len(texts)).astype(float),
        "n_words": np.bincount(clauses.owner, clauses.words.counts, len(texts)).astype(
            np.int64
        ),
        "clauses": build_list_array(
            matches, np.bincount(clauses.owner[matched_indices], minlength=len(texts))
        ),
    }
    return pa.record_batch(columns).to_struct_array()
