"""Rule-based quality filters: per-document text statistics and per-host boilerplate removal."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pulsemill.functions.rows import evaluate_once
from pulsemill.llm.columns import (
    DOCUMENT_KEY,
    bind,
    nest_row,
    document_key,
    unnest_row,
    sanitize_text,
)
from pulsemill.skew.lookup import Lookup
from pulsemill.workspace import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_PAGE_KEY = ("host", *DOCUMENT_KEY)
_HOST_LINE_KEY = ("host", "line_hash")


@dataclass(frozen=True)
class TextLimits:
    """Thresholds for the per-document quality checks.

    Attributes:
        min_words: Minimum word count.
        window_words: Size of the word n-grams checked for repetition.
        max_repeated_percent: Maximum percentage of words covered by repeated n-grams.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeated_percent: int = 30


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for detecting boilerplate lines and flagging cleaned documents as ``depleted``.

    Attributes:
        max_documents: Remove lines that occur in more than this many of a host's documents.
        max_host_share: Remove lines that occur in more than this fraction of a host's documents.
        min_documents: Minimum document frequency of a line for ``max_host_share`` to apply.
        max_removed_share: Flag documents that lose more than this fraction of their characters.
        min_remaining_chars: Flag documents that lose any text and fall below this length.
    """

    max_documents: int = 100
    max_host_share: float = 0.02
    min_documents: int = 5
    max_removed_share: float = 0.5
    min_remaining_chars: int = 50


def check_texts(documents: DataFrame, limits: TextLimits = TextLimits()) -> DataFrame:
    """Compute statistics for each full text and check them against ``limits``, without a shuffle.

    Words are split on ASCII whitespace. Null or empty texts have zero counts and fail the check.
    Rows are evaluated independently, and output columns overwrite any with the same name.

    Returns:
        ``documents`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
        lines that duplicate an earlier line), ``n_repeat_words`` (words covered by a repeated
        n-gram, including its first occurrence) and ``base_failed``.
    """
    text = col("text")
    words = array_remove(split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )

    def compute_stats(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, limits.window_words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    stats_df = nest_row(documents, sanitize_text().alias("text"))
    stats_df = stats_df.withColumn("counts", evaluate_once(bind(words, compute_stats)))
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > limits.max_repeated_percent * n_words
    checked_df = stats_df.select("*", "counts.*").withColumn(
        "base_failed", (n_words < limits.min_words) | too_repetitive
    )
    return unnest_row(
        checked_df, *stats_df.schema["counts"].dataType.names, "base_failed"
    )


@dataclass(frozen=True)
class Boilerplate:
    """Lines shared by many documents from the same host, such as menus and footers.

    Lines are compared by a hash of their lowercased letters, so counters, dates and punctuation
    are ignored. Lines without letters are kept. Documents with identical text count once, since
    deduplication handles exact copies. Null hosts form their own group.

    Attributes:
        host: Name of the host column.
        limits: Thresholds for removing lines and flagging documents.
        found: Boilerplate line indices (``places``) and character count (``lost``) for each
            affected document.
    """

    host: str
    limits: LineLimits
    found: Lookup

    @classmethod
    def find(
        cls,
        documents: DataFrame,
        host: str = "source",
        limits: LineLimits = LineLimits(),
    ) -> "Boilerplate":
        """Detect boilerplate in one scan. Only hashes are shuffled, after map-side aggregation."""
        lines = materialize(
            _explode_hashed_lines(documents.select(*_page_columns(host)))
        )
        removed_chars = aggregate("lines.chars", lit(0), lambda acc, chars: acc + chars)
        n_copies = (col("rows") / size("lines")).alias("copies")
        distinct_lines = collect_set(struct("place", "chars"))
        boilerplate_df = (
            Lookup.of(_find_boilerplate_lines(lines, limits), _HOST_LINE_KEY)
            .keep(lines)
            .groupBy(*_PAGE_KEY)
            .agg(distinct_lines.alias("lines"), F.count("*").alias("rows"))
            .select(
                *_PAGE_KEY,
                col("lines.place").alias("places"),
                removed_chars.alias("lost"),
                n_copies,
            )
        )
        return cls(host, limits, Lookup.of(boilerplate_df, _PAGE_KEY, sizes="copies"))

    def remove(self, documents: DataFrame) -> DataFrame:
        """Add ``clean_text``, ``n_removed_lines`` and ``depleted`` to ``documents``.

        Expects the documents passed to :meth:`find`. Null texts are treated as empty and are never
        flagged as depleted. All rows are returned, including duplicates, and output columns
        overwrite any with the same name.
        """
        pages = nest_row(documents, *_page_columns(self.host)).withColumn(
            "chars", length("text")
        )
        removed_chars = col("lost")
        total_chars = col("chars")
        exceeds_max_removed = (
            removed_chars > self.limits.max_removed_share * total_chars
        )
        below_min_remaining = (
            total_chars - removed_chars < self.limits.min_remaining_chars
        )
        output_columns = {
            "clean_text": _remove_lines(col("text"), col("places")),
            "n_removed_lines": zeroifnull(array_size("places")).cast("long"),
            "depleted": removed_chars.isNotNull()
            & (exceeds_max_removed | below_min_remaining),
        }
        return unnest_row(
            self.found.attach(pages, "left").withColumns(output_columns),
            *output_columns,
        )


def _page_columns(host: str) -> list[Column]:
    return [
        xxhash64(col(host)).alias("host"),
        *document_key(),
        sanitize_text().alias("text"),
    ]


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column, width: int) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, idx: Column) -> Column:
            prev_window = get(sorted_windows, idx - 1)
            next_window = get(sorted_windows, idx + 1)
            return (window["run"] == prev_window["run"]) | (
                window["run"] == next_window["run"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, idx: least(get(starts, idx + 1) - start, lit(width))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_duplicate_ngram_words(ngrams: Column) -> Column:
        windows = transform(
            ngrams, lambda ngram, idx: struct(ngram.alias("run"), idx.alias("start"))
        )
        n_covered = bind(
            bind(sort_array(windows), find_duplicate_starts), count_covered_words
        )
        return when(_count_duplicates(ngrams) > 0, n_covered).otherwise(0)

    ngrams = F.slice(_hash_ngrams(words, width), 1, size(words) - width + 1)
    return when(
        size(words) > width, bind(ngrams, count_duplicate_ngram_words)
    ).otherwise(0)


def _hash_ngrams(words: Column, width: int) -> Column:
    """Compute a 64-bit hash of the n-gram starting at each word by recursively hashing its halves."""
    if width == 1:
        return words

    def combine_hashes(half_hashes: Column) -> Column:
        return transform(
            half_hashes,
            lambda left, idx: xxhash64(left, get(half_hashes, idx + width // 2)),
        )

    return bind(_hash_ngrams(words, width - width // 2), combine_hashes)


def _explode_hashed_lines(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per line. ``line_hash`` is null for lines without letters."""
    lines = pages.select(
        *_PAGE_KEY, posexplode(split("text", "\n")).alias("place", "line")
    )
    letters = regexp_replace(lower("line"), r"\P{L}+", "")
    line_hash = bind(
        letters, lambda normalised: when(normalised != "", xxhash64(normalised))
    )
    return lines.select(
        *_PAGE_KEY, "place", length("line").alias("chars"), line_hash.alias("line_hash")
    )


def _find_boilerplate_lines(lines: DataFrame, limits: LineLimits) -> DataFrame:
    n_distinct_texts = count_distinct("text_hash")
    doc_freq = col("documents")
    host_counts = (
        lines.filter(col("place") == 0)
        .groupBy("host")
        .agg(n_distinct_texts.alias("host_documents"))
    )
    line_counts = (
        lines.dropna(subset="line_hash")
        .groupBy(*_HOST_LINE_KEY)
        .agg(n_distinct_texts.alias("documents"))
    )
    exceeds_max_docs = doc_freq > limits.max_documents
    meets_min_docs = doc_freq >= limits.min_documents
    exceeds_host_share = doc_freq > limits.max_host_share * col("host_documents")
    frequent_lines = Lookup.of(host_counts, ["host"]).attach(
        line_counts.filter(exceeds_max_docs | meets_min_docs)
    )
    return frequent_lines.filter(exceeds_max_docs | exceeds_host_share).select(
        *_HOST_LINE_KEY
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda idx: get(lines, idx)), "\n"
        )

    return when(line_indices.isNull(), text).otherwise(
        bind(split(text, "\n"), join_remaining_lines)
    )
