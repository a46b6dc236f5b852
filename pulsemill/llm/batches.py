"""Helpers for processing Arrow batches in chunks to bound task memory.

Texts are never split, so a chunk holds about ``CHUNK_BYTES`` plus at most one longer text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from pulsemill.llm.columns import sanitize_text

CHUNK_BYTES = 2**21
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with batches split by the byte size of their ``text`` column."""

    def iter_chunks(batches: Batches) -> Batches:
        for batch in batches:
            for start, num_rows in _chunk_ranges(
                pc.binary_length(batch["text"]), CHUNK_BYTES
            ):
                yield batch.slice(start, num_rows)
        # The worker outlives the task, and Arrow's allocator would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    _set_default_batch_bytes(df.sparkSession)
    return df.mapInArrow(lambda batches: func(iter_chunks(batches)), schema)


def iter_list_chunks(
    batches: Batches, col_name: str, chunk_size: int
) -> Iterator[pa.ListArray]:
    """Yield slices of a list column, each totaling about ``chunk_size`` list elements."""
    for batch in batches:
        for start, num_rows in _chunk_ranges(
            pc.list_value_length(batch[col_name]), chunk_size
        ):
            yield batch[col_name].slice(start, num_rows)


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. It must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        ranges = _chunk_ranges(pc.binary_length(texts), CHUNK_BYTES)
        return pa.concat_arrays(
            [func(texts.slice(start, num_rows)) for start, num_rows in ranges]
        )

    _set_default_batch_bytes(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)(sanitize_text())


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`texts_to_bytes`."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def build_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def get_run_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and zero-based position in that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace.

    Attributes:
        values: All words, in order.
        owner: The index of the source text of each word.
        counts: The word count of each text.
    """

    values: pa.Array
    owner: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts``, which must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
        text_indices = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
        return cls(
            tokens.flatten().filter(non_empty),
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab, indices = self.encoded()
        vocab_bytes = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh64_intdigest, vocab_bytes), np.uint64).view(np.int64)[
            indices
        ]


def _set_default_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a size.

    Batches are allocated off-heap, where Spark's default size costs an executor hundreds of MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def _chunk_ranges(sizes: pa.Array, chunk_size: int) -> Iterator[tuple[int, int]]:
    chunk_ids = sizes_to_offsets(sizes.to_numpy())[:-1] // chunk_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return zip(starts.tolist(), np.diff(starts, append=len(chunk_ids)).tolist())
