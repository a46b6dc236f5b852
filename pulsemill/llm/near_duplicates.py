"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint blocks,
so only those that share a block are compared. Oversized buckets are split recursively in the same
way, using the bits that vary among their members. No matches are lost, each task compares a bounded
number of fingerprints at a time, and blocking keys lengthen automatically as the corpus grows.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    min_by,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from pulsemill.llm.batches import (
    Batches,
    Words,
    sizes_to_offsets,
    iter_list_chunks,
    build_list_array,
    apply_text_udf,
    get_run_positions,
    texts_to_bytes,
)
from pulsemill.llm.bloom import BloomFilteredLookup
from pulsemill.llm.columns import (
    DOCUMENT_KEY,
    ROW_STRUCT_COLUMN,
    nest_row,
    document_key,
    unnest_row,
)
from pulsemill.llm.components import connected_components, find_min_reachable_nodes
from pulsemill.skew.lookup import Lookup
from pulsemill.workspace import materialize

_SEED = 42
_FINGERPRINT_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for near-duplicate matching.

    Attributes:
        shingle_words: Number of words per shingle.
        max_distance: Maximum Hamming distance between matching fingerprints.
        bucket_size: Maximum number of fingerprints compared pairwise; larger buckets are
            split. Affects performance only, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    bucket_size: int = 512

    def __post_init__(self) -> None:
        # Ensures an oversized bucket has a varying bit in every block, so every split shrinks it.
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                f"The bucket size must be at least {2**self.max_distance}."
            )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Shingles are word n-grams with ASCII letters lowercased; a shorter text is a single shingle. A
    fingerprint bit is set if it is set in over half of the shingle hashes. A null text or one
    without words has fingerprint 0 and is matched like any other. Rows with a null ``doc_id`` are
    matched too, and ``component_id`` is null only if every id in the group is null. Duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(documents, config)
    groups = members.groupBy("component").agg(
        F.min("doc_id").alias("least_id"), count("*").alias("rows")
    )
    joined = Lookup.of(groups.filter("rows > 1"), ["component"], "rows").attach(
        members, "left"
    )
    component_id = coalesce("least_id", "doc_id").alias("component_id")
    return joined.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by a hash of the
    text, then by a hash of all columns.
    """
    members = _assign_components(documents, config)
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    groups = members.groupBy("component").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    duplicate_keys = (
        Lookup.of(groups.filter("rows > 1"), ["component"], "rows")
        .attach(members)
        .groupBy(*DOCUMENT_KEY, (sort_key == col("first")).alias("is_first"))
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    duplicate_lookup = BloomFilteredLookup.of(duplicate_keys, DOCUMENT_KEY, "count")
    rows = nest_row(documents, *document_key())
    deduplicated = duplicate_lookup.exclude(rows).select(ROW_STRUCT_COLUMN)
    tied_keys = Lookup(duplicate_lookup.table.filter("is_first"), DOCUMENT_KEY, "count")
    if not tied_keys.is_empty:
        canonical_row = min_by(
            ROW_STRUCT_COLUMN, xxhash64(col(ROW_STRUCT_COLUMN).cast("string"))
        ).alias(ROW_STRUCT_COLUMN)
        deduplicated = deduplicated.union(
            tied_keys.keep(rows)
            .groupBy(*DOCUMENT_KEY)
            .agg(canonical_row)
            .select(ROW_STRUCT_COLUMN)
        )
    return unnest_row(deduplicated)


def build_similarity_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Build (``left``, ``right``) edges with the same connectivity as the full similarity graph.

    Each bucket emits at most one edge per member, regardless of how many of its pairs match.
    """
    num_blocks = config.max_distance + 1
    varying_bits = col("varying")
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    (masks,) = (
        distinct_fingerprints.sparkSession.range(1)
        .select(_build_block_masks(lit(-1), num_blocks))
        .first()
    )
    rows_to_split = distinct_fingerprints.withColumns(
        {"bucket": lit(0), "masks": lit(masks)}
    )
    small_buckets = []
    while True:
        bucketed = _split_buckets_by_block(rows_to_split)
        bucket_stats = bucketed.groupBy("bucket").agg(
            count("*").alias("size"),
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
        )
        oversized = bucket_stats.filter(col("size") > config.bucket_size)
        oversized_lookup = Lookup.of(
            oversized.withColumn("masks", _build_block_masks(varying_bits, num_blocks)),
            ["bucket"],
            "size",
        )
        small_buckets.append(oversized_lookup.exclude(bucketed))
        if oversized_lookup.is_empty:
            break
        rows_to_split = materialize(
            oversized_lookup.attach(bucketed).select(*bucketed.columns, "masks")
        )
    buckets = (
        reduce(DataFrame.union, small_buckets)
        .groupBy("bucket")
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
    )
    build_edges = partial(_link_within_buckets, max_distance=config.max_distance)
    # A retried task may emit different but equivalent edges, so materialize before any shuffle.
    return materialize(
        buckets.select("members").mapInArrow(build_edges, "left long, right long")
    )


def simhash(shingle_words: int) -> Column:
    """Compute the 64-bit SimHash fingerprint of the ``text`` column."""
    return apply_text_udf(partial(_compute_fingerprints, width=shingle_words), "long")


def _assign_components(documents: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component`` (a representative fingerprint)."""
    fingerprint = simhash(config.shingle_words).alias("fingerprint")
    rows = materialize(documents.select(*document_key(), fingerprint))
    components = connected_components(
        build_similarity_edges(rows, config)
    ).withColumnRenamed("node", "fingerprint")
    members = Lookup(components, ["fingerprint"]).attach(rows, "left")
    return members.withColumn("component", coalesce("component", "fingerprint"))


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts).cast(pa.string()))
    data, _ = texts_to_bytes(
        pc.binary_join(build_list_array(words.values, [len(words.values)]), " ")
    )
    word_starts = sizes_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
    )
    text_indices, positions = get_run_positions(shingle_counts)
    start_word = sizes_to_offsets(words.counts)[text_indices] + positions
    end_word = start_word + np.minimum(words.counts, width)[text_indices]
    spans = map(
        slice, word_starts[start_word].tolist(), (word_starts[end_word] - 1).tolist()
    )
    shingles = map(data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(text_indices)
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    bit_counts = [
        text_bits.sum(axis=0, dtype=np.uint32)
        for text_bits in np.split(bits, shingle_counts.cumsum()[:-1])
    ]
    majority = np.array(bit_counts) > shingle_counts[:, None] // 2
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _build_block_masks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_blocks`` masks."""
    single_bit_masks = transform(
        sequence(lit(0), lit(63)),
        lambda position: call_function("shiftleft", lit(1).cast("long"), position),
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(block_index: int) -> Column:
        block_bits = F.filter(
            set_bits, lambda _, index: index % num_blocks == block_index
        )
        return aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(num_blocks)))


def _split_buckets_by_block(df: DataFrame) -> DataFrame:
    """Assign each fingerprint to one sub-bucket of its ``bucket`` per mask, by its masked bits."""
    block = col("fingerprint").bitwiseAND(col("mask"))
    bucket = xxhash64("bucket", "mask", block).alias("bucket")
    return df.withColumn("mask", explode("masks")).select(bucket, "fingerprint")


def _link_within_buckets(batches: Batches, max_distance: int) -> Batches:
    for buckets in iter_list_chunks(batches, "members", _FINGERPRINT_BATCH_SIZE):
        members = buckets.flatten().to_numpy()
        bits = members.view(np.uint64)
        sizes = pc.list_value_length(buckets).to_numpy()
        bucket_ends = np.repeat(sizes.cumsum(), sizes)
        left, pairs = np.arange(len(members)), []
        for offset in range(1, sizes.max()):
            left = left[left + offset < bucket_ends[left]]
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            pairs.append(np.stack([matches, matches + offset]))
        # Index nodes by value so a group gets the same root, and the same edges, in every bucket.
        values, node_ids = np.unique(members, return_inverse=True)
        roots = values[
            find_min_reachable_nodes(len(values), *node_ids[np.hstack(pairs)])
        ]
        is_non_root = roots != values
        yield pa.record_batch(
            {"left": values[is_non_root], "right": roots[is_non_root]}
        )
