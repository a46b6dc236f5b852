"""Detect benchmark contamination in training documents using only Spark expressions.

Each document is compared with a benchmark item using sliding windows of the item's size. Each
window gets a SimHash fingerprint, a multi-index over Hamming blocks retrieves every item within
the radius, and the exact weighted Jaccard similarity of their shingles verifies the match.

Windows that cannot match are pruned before fingerprinting. A shingle absent from the benchmark has
the maximum weight, so the fraction of a window's shingles found in the benchmark must be at least
``similarity``. A size-capped Bloom filter finds the few spans where that is possible, so the corpus
is scanned but its shingles are never shuffled. Duplicate spans are evaluated only once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pulsemill.functions.rows import evaluate_once
from pulsemill.llm.bloom import BlockedBloomFilter, BloomFilteredLookup
from pulsemill.llm.columns import (
    DOCUMENT_KEY,
    nest_row,
    document_key,
    unnest_row,
    sanitize_text,
)
from pulsemill.llm.window_simhash import PackedBitCounters, MultiIndexHasher
from pulsemill.skew.lookup import Lookup
from pulsemill.workspace import materialize

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
# Weights are integers up to this value, so sums do not depend on summation order.
_FULL_WEIGHT = 1000
_TILE_KEY = (*DOCUMENT_KEY, "tile_start")


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for matching a document window to a benchmark item.

    Attributes:
        shingle_words: Number of words per shingle.
        similarity: Minimum weighted Jaccard similarity. Shingles shared by many items are
            down-weighted, so a benchmark's template alone does not count as contamination.
        radius: Maximum Hamming distance between fingerprints. At a similarity of 0.8 the
            distance averages 10 bits, and is at most 17 in over 99% of cases.
        blocks: Number of Hamming blocks. Fewer blocks make the index larger and more selective.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError(
                f"The similarity is a share above 0, not {self.similarity}."
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document and benchmark item found in it.

    Words are runs of letters and digits, compared in lowercase. A text shorter than a shingle is
    treated as a single shingle, so such an item only matches a document of exactly those words. A
    document shorter than an item is one window. Null texts and texts without words match nothing.
    Null ids are reported as null, duplicate rows count once, other columns are ignored, and either
    input may be empty.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        benchmark: Rows with ``item_id`` and ``text``.
        config: Matching thresholds and index settings.

    Returns:
        ``doc_id``, ``text_hash`` and ``item_id``, plus the ``similarity``, zero-based
        ``start_word`` and Hamming ``distance`` of the most similar window (the first, if tied).
    """
    return _match_benchmark_items(documents, benchmark, config).select(
        *DOCUMENT_KEY, "item_id", "best.similarity", "best.start_word", "best.distance"
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, leaving other rows unchanged."""
    matches = _match_benchmark_items(documents, benchmark, config)
    contaminated_keys = matches.groupBy(*DOCUMENT_KEY).agg(F.max("hits").alias("hits"))
    keyed_rows = nest_row(documents, *document_key())
    return unnest_row(
        BloomFilteredLookup.of(contaminated_keys, DOCUMENT_KEY, "hits").exclude(
            keyed_rows
        )
    )


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the ``best`` window and ``hits`` (including duplicate rows) per document and item."""
    items = _Items.of(benchmark, config)
    candidate_tiles = materialize(_find_candidate_tiles(documents, items, config))
    distinct_tiles = materialize(candidate_tiles.drop(*_TILE_KEY).distinct())
    candidates = _find_candidate_pairs(
        _fingerprint_windows(distinct_tiles, items, config), items, config
    )
    verified = Lookup.of(
        _verify_candidates(candidates.join(distinct_tiles, "tile"), items, config),
        ["tile"],
    )
    best_match = F.min(
        struct(-col("similarity"), "start_word", "distance", "similarity")
    )
    return (
        verified.attach(candidate_tiles.select(*_TILE_KEY, "tile"))
        .withColumn("start_word", (col("tile_start") + col("start")).cast("long"))
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(best_match.alias("best"), count("*").alias("hits"))
    )


@dataclass(frozen=True)
class _Items:
    """Preprocessed benchmark items, keyed by ``item``, a hash of the id and text.

    Attributes:
        shingles: The ``weight`` and ``item_copies`` per ``item`` and distinct ``shingle``.
        weights: The ``weight`` of each distinct ``shingle``.
        summaries: The ``item_id``, ``size``, ``item_weight`` and ``item_fingerprint`` per ``item``.
        sizes: Distinct item sizes in shingles, in ascending order.
    """

    shingles: DataFrame
    weights: Lookup
    summaries: DataFrame
    sizes: list[int]

    @classmethod
    def of(cls, benchmark: DataFrame, config: ContaminationConfig) -> "_Items":
        item_key = xxhash64("item_id", sanitize_text()).alias("item")
        texts = benchmark.select(
            item_key, "item_id", _extract_words().alias("words")
        ).distinct()
        occurrences = materialize(
            _explode_shingles(texts, config).select(
                "item", "item_id", "size", "shingle"
            )
        )
        # Safe to collect: the row count is bounded by the word count of the longest item.
        item_counts_by_size = dict(
            occurrences.groupBy("size").agg(count_distinct("item")).collect()
        )
        total_items = lit(sum(item_counts_by_size.values()))
        idf = log1p(total_items / count_distinct("item")) / log1p(total_items)
        weight = ceil(_FULL_WEIGHT * idf).alias("weight")
        weights = Lookup.of(occurrences.groupBy("shingle").agg(weight), ["shingle"])
        weighted = weights.attach(occurrences)
        sizes = sorted(item_counts_by_size) or [1]
        bit_counters = PackedBitCounters(sizes[-1])
        lane_sums = [F.sum(lane) for lane in bit_counters.lanes(col("shingle"))]
        summaries = weighted.groupBy("item", "item_id", "size").agg(
            F.sum("weight").alias("item_weight"),
            bit_counters.fingerprint(lane_sums, col("size")).alias("item_fingerprint"),
        )
        item_copies = count("*").alias("item_copies")
        shingles = weighted.groupBy("item", "shingle", "weight").agg(item_copies)
        return cls(shingles, weights, summaries, sizes)


def _extract_words() -> Column:
    return regexp_extract_all(lower(sanitize_text()), lit(_WORD_PATTERN), 0)


def _shingle_count(config: ContaminationConfig) -> Column:
    return greatest(size("words") - config.shingle_words + 1, lit(1))


def _explode_shingles(texts: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Explode ``words`` into hashed shingles with their position (``place``) and count (``size``)."""
    positions = when(size("words") > 0, sequence(lit(0), col("size") - 1))
    # Out-of-range words are null, which the hash ignores.
    words = (
        get("words", col("place") + offset) for offset in range(config.shingle_words)
    )
    return (
        texts.withColumn("size", _shingle_count(config))
        .withColumn("place", explode(positions))
        .withColumn("shingle", xxhash64(*words))
        .drop("words")
    )


def _find_candidate_tiles(
    documents: DataFrame, items: _Items, config: ContaminationConfig
) -> DataFrame:
    """Return the ``words`` of each tile with enough benchmark shingles to contain a match.

    Tiles are twice as long as the longest item and overlap by half, so a window that starts in the
    first half of a tile is fully contained in it. ``tile`` is a hash of the words and the
    ``longest`` window length that fits in their document, so duplicates get the same key.
    """
    stride, position = items.sizes[-1], col("place")
    bloom_filter = BlockedBloomFilter.of(items.weights.table, "shingle")
    shingles = _explode_shingles(
        documents.select(*document_key(), _extract_words().alias("words")), config
    )
    last_tile_start = position - position % stride
    tiles = (
        bloom_filter.probe(shingles, "shingle", "is_known")
        .filter("is_known")
        .withColumn(
            "tile_start", explode(array(last_tile_start - stride, last_tile_start))
        )
        .filter(col("tile_start") >= 0)
        .groupBy(*_TILE_KEY, "size")
        .count()
        .filter(col("count") / least("size", lit(items.sizes[0])) >= config.similarity)
    )
    tile_starts = tiles.groupBy(*DOCUMENT_KEY).agg(
        collect_list("tile_start").alias("starts"), F.max("count").alias("hits")
    )
    texts = documents.select(*document_key(), "text")
    candidate_documents = BloomFilteredLookup.of(
        tile_starts, DOCUMENT_KEY, "hits"
    ).attach(texts)
    tile_words = F.slice(
        "words", col("tile_start") + 1, 2 * stride + config.shingle_words - 1
    )
    return (
        candidate_documents.withColumn("words", _extract_words())
        .withColumn("longest", least(_shingle_count(config), lit(stride)))
        .withColumn("tile_start", explode("starts"))
        .select(*_TILE_KEY, "longest", tile_words.alias("words"))
        .withColumn("tile", xxhash64("longest", "words"))
    )


def _fingerprint_windows(
    tiles: DataFrame, items: _Items, config: ContaminationConfig
) -> DataFrame:
    """Compute ``fingerprint`` and ``window_weight`` for each item-sized window that could match."""
    bit_counters = PackedBitCounters(items.sizes[-1])
    stride = items.sizes[-1]
    lanes = {
        f"lane{index}": lane
        for index, lane in enumerate(bit_counters.lanes(col("shingle")))
    }
    addends = lanes | {
        "known": col("weight").isNotNull().cast("long"),
        "weight": coalesce("weight", lit(_FULL_WEIGHT)),
    }
    window_spec = (
        Window.partitionBy("tile")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = [
        F.sum(addend).over(window_spec).alias(name) for name, addend in addends.items()
    ]
    prefix_sums = (
        items.weights.attach(
            _explode_shingles(tiles.repartition("tile"), config), "left"
        )
        .select("tile", "longest", "place", *running_sums)
        .groupBy("tile", "longest")
        .agg(
            sort_array(collect_list(struct("place", *addends))).alias("sums"),
            F.max("known").alias("known_in_tile"),
        )
    )
    start, length = col("start"), col("length")

    def sum_over_window(name: str) -> Column:
        preceding_sum = coalesce(get("sums", start - 1)[name], lit(0))
        return get("sums", start + length - 1)[name] - preceding_sum

    fingerprint = bit_counters.fingerprint(
        [sum_over_window(lane) for lane in lanes], length
    )
    last_start = least(size("sums") - length, lit(stride - 1))
    return (
        prefix_sums.withColumn("size", explode(lit(items.sizes)))
        .withColumn("length", least("size", "longest"))
        .filter(
            (last_start >= 0) & (col("known_in_tile") / length >= config.similarity)
        )
        .withColumn("start", explode(sequence(lit(0), last_start)))
        .filter(sum_over_window("known") / length >= config.similarity)
        .withColumn("window_weight", sum_over_window("weight"))
        .withColumn("fingerprint", evaluate_once(fingerprint))
        .select("tile", "size", "start", "length", "window_weight", "fingerprint")
    )


def _find_candidate_pairs(
    windows: DataFrame, items: _Items, config: ContaminationConfig
) -> DataFrame:
    """Pair each window exactly once with every item of the same size within the Hamming radius."""
    hasher = MultiIndexHasher(config.radius, config.blocks)
    window_fingerprint = col("fingerprint")
    item_fingerprint = col("item_fingerprint")
    index = items.summaries.withColumn(
        "key", explode(hasher.index_keys(item_fingerprint))
    )
    probes = windows.withColumn("key", explode(hasher.probe_keys(window_fingerprint)))
    differing_bits = window_fingerprint.bitwiseXOR(item_fingerprint)
    return (
        Lookup.of(index, ["size", "key"])
        .attach(probes)
        .filter(hasher.is_first_hit(col("key"), differing_bits))
        .withColumn("distance", bit_count(differing_bits))
    )


def _verify_candidates(
    candidates: DataFrame, items: _Items, config: ContaminationConfig
) -> DataFrame:
    """Keep the candidate pairs whose shingle multisets meet the weighted Jaccard threshold."""
    pair_columns = (
        "tile",
        "start",
        "item",
        "item_id",
        "distance",
        "window_weight",
        "item_weight",
    )
    words = F.slice("words", col("start") + 1, col("length") + config.shingle_words - 1)
    shared_weight = col("shared_weight")
    return (
        Lookup.of(items.shingles, ["item", "shingle"])
        .attach(
            _explode_shingles(
                candidates.select(*pair_columns, words.alias("words")), config
            )
        )
        .groupBy(*pair_columns, "shingle", "weight", "item_copies")
        .count()
        .groupBy(*pair_columns)
        .agg(
            F.sum(col("weight") * least("count", "item_copies")).alias("shared_weight")
        )
        .withColumn(
            "similarity",
            shared_weight / (col("window_weight") + col("item_weight") - shared_weight),
        )
        .filter(col("similarity") >= config.similarity)
        .select("tile", "start", "item_id", "distance", "similarity")
    )
