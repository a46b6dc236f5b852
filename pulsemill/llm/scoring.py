"""Corpus scoring with count-based language models whose size grows with the corpus.

A model tokenizes text into units, such as words or byte n-grams, and assigns each unit values that
sum to the text's scores. The first pass counts all units. The second pass looks up the most
frequent units in a size-limited broadcast table. The remaining units go through a shuffle join,
which has no hot keys because those units are rare.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
)

from pulsemill.llm.batches import (
    Batches,
    sizes_to_offsets,
    build_list_array,
    map_text_batches,
)
from pulsemill.llm.columns import sanitize_text
from pulsemill.workspace import materialize

UnitTokenizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class CountModel:
    """A language model whose scores are sums of per-unit values.

    Attributes:
        cut: Tokenizer that returns a flat array of 64-bit unit IDs and the unit count of each
            text, which is at least one.
        evaluate: Maps a DataFrame of ``unit``, ``trained`` (count in the training texts) and
            ``seen`` (count in all texts) to one of ``unit``, ``seen`` and the value columns to sum.
    """

    cut: UnitTokenizer
    evaluate: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Scores:
    """The result of :func:`score_corpus`.

    Attributes:
        documents: One row per input row, with ``doc_id``, ``training`` and each model's sums.
        trained_units: Total unit count of the training texts, per model.
    """

    documents: DataFrame
    trained_units: list[int]


def score_corpus(
    documents: DataFrame,
    training_condition: Column,
    models: Sequence[CountModel],
    broadcast_units: int = 2**20,
) -> Scores:
    """Fit ``models`` on the rows matching ``training_condition``, then score every row.

    Texts are not truncated, and null text is treated as empty. Rows where the condition is null
    are excluded from training. Duplicate rows are each counted and scored, regardless of
    ``doc_id``. Other columns are ignored, and empty input produces no rows. ``broadcast_units``
    limits the size of each model's broadcast table; it affects performance, not scores.
    """
    is_training = coalesce(training_condition, lit(False)).alias("training")
    texts = documents.select(
        col("doc_id").cast("long"), is_training, sanitize_text().alias("text")
    )
    tokenizers = [model.cut for model in models]
    counts = materialize(_count_units(texts, tokenizers))
    tables = [
        materialize(
            model.evaluate(counts.where(col("model") == model_id).drop("model"))
        )
        for model_id, model in enumerate(models)
    ]
    training_totals = dict(counts.groupBy("model").sum("trained").collect())
    return Scores(
        _sum_values(texts, tokenizers, tables, broadcast_units),
        [training_totals.get(model_id, 0) for model_id in range(len(models))],
    )


def _count_units(texts: DataFrame, tokenizers: Sequence[UnitTokenizer]) -> DataFrame:
    def count_batch_units(batches: Batches) -> Batches:
        for batch in batches:
            is_holdout = ~batch["training"].to_numpy(zero_copy_only=False)
            for model_id, tokenize in enumerate(tokenizers):
                units, sizes = tokenize(batch["text"])
                unique_units, total_counts = np.unique(units, return_counts=True)
                holdout_units, holdout_counts = np.unique(
                    units[is_holdout.repeat(sizes)], return_counts=True
                )
                training_counts = total_counts.copy()
                training_counts[
                    unique_units.searchsorted(holdout_units)
                ] -= holdout_counts
                model_ids = np.full(len(total_counts), model_id, np.int32)
                yield pa.record_batch(
                    {
                        "model": model_ids,
                        "unit": unique_units,
                        "trained": training_counts,
                        "seen": total_counts,
                    }
                )

    counts = map_text_batches(
        texts, count_batch_units, "model int, unit long, trained long, seen long"
    )
    totals = (F.sum(name).alias(name) for name in ("trained", "seen"))
    return counts.groupBy("model", "unit").agg(*totals)


def _get_value_columns(table: DataFrame) -> list[str]:
    return [name for name in table.columns if name not in ("unit", "seen")]


def _find_frequency_cutoff(table: DataFrame, unit_budget: int) -> int:
    """Use a histogram of unit counts to find a cutoff that at most ``unit_budget`` units exceed."""
    histogram = (
        table.groupBy(floor(4 * log2("seen"))).agg(F.max("seen"), count("*")).collect()
    )
    for _, max_count, num_units in sorted(histogram, reverse=True):
        unit_budget -= num_units
        if unit_budget < 0:
            return max_count
    return 0


def _sum_values(
    texts: DataFrame,
    tokenizers: Sequence[UnitTokenizer],
    tables: Sequence[DataFrame],
    broadcast_units: int,
) -> DataFrame:
    rare_conditions = [
        col("seen") <= _find_frequency_cutoff(table, broadcast_units)
        for table in tables
    ]
    frequent_tables = [
        table.where(~is_rare) for table, is_rare in zip(tables, rare_conditions)
    ]
    # Materialize so that row IDs stay stable across downstream reads and task retries.
    row_id = monotonically_increasing_id()
    partial_sums = materialize(
        _sum_frequent(texts, tokenizers, frequent_tables).withColumn("serial", row_id)
    )
    contributions = partial_sums.drop("rare")
    for model_id, (table, is_rare) in enumerate(zip(tables, rare_conditions)):
        rare_units = partial_sums.select(
            "serial", explode(col("rare")[str(model_id)]).alias("unit")
        )
        rare_values = rare_units.join(table.where(is_rare), "unit").drop("unit", "seen")
        contributions = contributions.unionByName(rare_values, allowMissingColumns=True)
    sums = (
        F.sum(name).cast(table.schema[name].dataType).alias(name)
        for table in tables
        for name in _get_value_columns(table)
    )
    passthrough_columns = (F.max(name).alias(name) for name in ("doc_id", "training"))
    return (
        contributions.groupBy("serial").agg(*passthrough_columns, *sums).drop("serial")
    )


def _sum_frequent(
    texts: DataFrame, tokenizers: Sequence[UnitTokenizer], tables: Sequence[DataFrame]
) -> DataFrame:
    """Sum unit values from ``tables`` per text, and list unmatched units by model in ``rare``."""

    def collect_lookup(table: DataFrame) -> tuple[pd.Index, dict[str, np.ndarray]]:
        rows = table.drop("seen").toArrow()
        # Missing units get index -1, which selects the appended 0.
        values = {
            name: np.append(rows[name].to_numpy(), 0.0)
            for name in _get_value_columns(table)
        }
        return pd.Index(rows["unit"].to_numpy()), values

    broadcast_lookups = texts.sparkSession.sparkContext.broadcast(
        [collect_lookup(table) for table in tables]
    )

    def sum_batch_values(batches: Batches) -> Batches:
        for batch in batches:
            columns = {name: batch[name] for name in ("doc_id", "training")}
            rare_units = {}
            for model_id, (tokenize, (unit_index, values)) in enumerate(
                zip(tokenizers, broadcast_lookups.value)
            ):
                units, sizes = tokenize(batch["text"])
                indices = unit_index.get_indexer(units)
                offsets = sizes_to_offsets(sizes)[:-1]
                for name, unit_values in values.items():
                    columns[name] = np.add.reduceat(unit_values[indices], offsets)
                missing_counts = np.add.reduceat(indices < 0, offsets, dtype=np.int64)
                rare_units[str(model_id)] = build_list_array(
                    units[indices < 0], missing_counts
                )
            yield pa.record_batch(
                columns | {"rare": pa.record_batch(rare_units).to_struct_array()}
            )

    sum_fields = ", ".join(
        f"{name} double" for table in tables for name in _get_value_columns(table)
    )
    rare_fields = ", ".join(
        f"`{model_id}`: array<long>" for model_id in range(len(tables))
    )
    return map_text_batches(
        texts,
        sum_batch_values,
        f"doc_id long, training boolean, {sum_fields}, rare struct<{rare_fields}>",
    )
