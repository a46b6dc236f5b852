"""Predefined queries over a directory of corpus tables, each stored as ``<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text).
"""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from pulsemill.llm.context_tree import context_tree_model
from pulsemill.llm.decontamination import find_contamination
from pulsemill.llm.near_duplicates import find_near_duplicate_groups
from pulsemill.llm.packing import pack_pieces
from pulsemill.llm.pieces import tokenize_into_pieces
from pulsemill.llm.pii.detector import PiiDetector
from pulsemill.llm.pii.examples import generate_synthetic_annotations
from pulsemill.llm.quality_classifier import score_quality
from pulsemill.llm.quality_rules import Boilerplate, check_texts
from pulsemill.llm.scoring import score_corpus
from pulsemill.llm.toxicity import ToxicityModel
from pulsemill.llm.unigrams import word_unigram_model
from pulsemill.plans.tables import path

SEQUENCE_TOKENS = 2048
_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(path(data_dir, name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with their match positions."""
    leaks = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return leaks.drop("text_hash")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under context-tree weighting and word unigram models.

    One seventh of the documents is held out from both models.
    """
    models = [word_unigram_model(), context_tree_model()]
    scores = score_corpus(
        table(spark, data_dir, "documents"), ~_in_fold(2, of=7), models
    )
    return scores.documents.select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(scores.trained_units[0]).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-col("score") * math.log2(10) / col("n_symbols")).alias("bits_per_byte"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII ``spans``, with counts and a digest of high-confidence spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(
            high_confidence_spans, lambda span: span["kind"] == kind
        )
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    high_confidence_spans = F.filter("pii", lambda span: span["certain"])
    pii_df = train_default_pii_detector(spark).find(table(spark, data_dir, "documents"))
    return pii_df.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(high_confidence_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality probabilities, training on positive labels with one quarter held out."""
    held_out = _in_fold(2, of=4)
    trusted = table(spark, data_dir, "labels").filter(~held_out & (col("quality") == 1))
    scores = score_quality(table(spark, data_dir, "documents"), trusted)
    return scores.select(*_prediction_columns(held_out, col("score"), 0.7), "prior")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's statistics and whether it is kept after per-source boilerplate removal."""
    documents = table(spark, data_dir, "documents")
    checked_df = Boilerplate.find(documents).remove(check_texts(documents))
    return checked_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~col("base_failed") & ~col("depleted")).alias("kept"),
        "n_removed_lines",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity probabilities, training on the labels with one fifth held out."""
    scores = train_toxicity_model(spark, data_dir).score(
        table(spark, data_dir, "documents")
    )
    n_clauses = size("toxic_clauses").cast("long").alias("n_clauses")
    return scores.select(
        *_prediction_columns(_in_fold(0, of=5), col("toxicity"), 0.5), n_clauses
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum ID in its group."""
    groups = find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out one fifth for evaluation."""
    labels = table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return ToxicityModel.fit(table(spark, data_dir, "documents"), labels)


def train_default_pii_detector(spark: SparkSession) -> PiiDetector:
    """Train a PII detector on synthetic examples. The result is the same for every corpus."""
    return PiiDetector.fit(generate_synthetic_annotations(spark))


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``documents``, replacing each piece's token IDs with a checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. False for null IDs."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _prediction_columns(
    held_out: Column, score: Column, threshold: float
) -> list[Column]:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), held_out.alias("held_out"), score.alias("score"), predicted]
