"""Turning documents into token pieces that fit a training sequence."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from pulsemill.llm.batches import (
    Batches,
    Words,
    sizes_to_offsets,
    build_list_array,
    map_text_batches,
    get_run_positions,
)
from pulsemill.llm.columns import sanitize_text

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 256


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    piece_tokens: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each whole document, append ``end_id``, and cut it only if it is too long.

    A null or empty text is one piece holding ``end_id``. Every row is cut by itself, whether its
    ``doc_id`` is null or repeated. Columns other than ``doc_id`` and ``text`` are ignored.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        tokenizer_file: A file of the ``tokenizers`` library. Executors need no copy of it.
        piece_tokens: The length of all pieces of a document but its last.
        end_id: The id that ends a document.
        by_word: Encode each distinct word once, which is several times faster. It gives the same
            ids only for tokenizers that split at white space and drop it.

    Returns:
        ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
        ``ids`` (little-endian unsigned 32-bit numbers).
    """
    context = documents.sparkSession.sparkContext
    shared = context.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def cut(batches: Batches) -> Batches:
        # A worker keeps its copy of a broadcast value, and so its known words, from task to task.
        if "encoder" not in shared.value:
            shared.value["encoder"] = _Encoder(shared.value["definition"])
        encoder = shared.value["encoder"]
        encode = encoder.by_word if by_word else encoder.by_text
        for chunk in batches:
            ids, counts = encode(chunk["text"])
            ended = np.insert(ids, counts.cumsum(), end_id)
            yield _split_into_pieces(chunk["doc_id"], ended, counts + 1, piece_tokens)

    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_text_batches(texts, cut, _PIECE_SCHEMA)


class _Encoder:
    """Maps texts to all their ids in a row and the number of ids of each."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids = [
            np.array(
                encode(text.as_py(), add_special_tokens=False).ids, _TOKEN_ID_DTYPE
            )
            for text in texts
        ]
        return np.concatenate(ids), np.array([len(of_text) for of_text in ids])

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts.cast(pa.string()))
        distinct, numbers = words.encoded()
        ids = self._look_up(distinct).take(numbers)
        counts = np.bincount(
            words.owner, pc.list_value_length(ids).to_numpy(), len(texts)
        )
        return ids.flatten().to_numpy(), counts.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words. Those met first, and so the frequent ones, are remembered."""
        wanted_as = pc.index_in(self._known["word"], words)
        old = wanted_as.drop_null().to_numpy()
        new = np.delete(np.arange(len(words)), old)
        calls = np.array_split(new, len(new) // _WORDS_PER_CALL + 1)
        new_ids = pa.concat_arrays([self._encode(words.take(call)) for call in calls])
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(wanted_as.is_valid()).chunks, new_ids]
        )
        if len(new) and self._known.nbytes < _MAX_CACHE_BYTES:
            learned = pa.table([words.take(new), new_ids], schema=self._known.schema)
            self._known = pa.concat_tables([self._known, learned])
        return ids.take(np.concatenate([old, new]).argsort())

    def _encode(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        word_starts = sizes_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        token_starts = np.array([start for start, _ in encoding.offsets], np.int64)
        sizes = np.diff(token_starts.searchsorted(word_starts))
        return build_list_array(np.array(encoding.ids, _TOKEN_ID_DTYPE), sizes)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, size: int
) -> pa.RecordBatch:
    document, piece = get_run_positions(-(-counts // size))
    start = piece * size
    length = np.minimum(counts[document] - start, size)
    offsets = (sizes_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(_TOKEN_ID_DTYPE))]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(document),
            "piece": piece.astype(np.int32),
            "start": start,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(length), buffers),
        }
    )
