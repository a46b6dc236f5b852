"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage. Outputs are persisted as Parquet, so they
can be inspected and losing an executor never recomputes a completed stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pulsemill.llm.decontamination import decontaminate
from pulsemill.llm.near_duplicates import SimHashConfig, drop_near_duplicates
from pulsemill.llm.queries import (
    train_toxicity_model,
    build_packing_manifest,
    train_default_pii_detector,
    table,
)
from pulsemill.workspace import new_folder_path, temporary_steps


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a model trained on the labelled documents in ``sf_dir``."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders, and recompute ``n_chars``."""
    redacted = train_default_pii_detector(spark).redact(docs)
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into training sequences."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_leaks),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest.

    Each stage writes to a new folder named after it, under ``output`` if given and under
    ``spark.checkpoint.dir`` otherwise.

    Every stage treats null text as empty, and all such documents form one duplicate group.
    Duplicate rows are reduced to one. Extra columns pass through until the last stage, and an
    empty input produces no rows.
    """
    docs = table(spark, sf_dir, "documents")
    root = output or new_folder_path(spark, "corpus")
    for name, stage in STAGES:
        with temporary_steps():
            stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
