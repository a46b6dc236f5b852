"""Compare the built-in queries' full output on a corrupted corpus with SQL or Python references."""

import math
import os
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from pulsemill.llm import queries
from pulsemill.plans.sql import load_equivalent_sql
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.builders import ascii_lower, split_words


@pytest.fixture(scope="module")
def corpus(damaged_dir):
    return pq.read_table(f"{damaged_dir}/documents.parquet")


@pytest.fixture(scope="module")
def texts(corpus):
    return collect_rows(corpus.select(["doc_id", "text"]))


def test_quality_verdicts_match_equivalent_sql(spark, damaged_dir, corpus):
    with duckdb.connect() as connection:
        connection.register("documents", corpus)
        expected = connection.sql(
            load_equivalent_sql(queries.quality_verdicts)
        ).fetchall()
    assert_rows_equal(queries.quality_verdicts(spark, damaged_dir), expected)


def test_unigram_scores_match_python_reference(spark, damaged_dir, texts):
    rows = [
        (
            doc_id,
            zlib.crc32(b"%d" % doc_id) % 7 == 2,
            [*split_words(ascii_lower(text)), None],
        )
        for doc_id, text in texts
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, held_out, tokens in rows:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        num_known = sum(token in counts for token in tokens)
        expected.append((doc_id, held_out, len(tokens), num_known, total, score))
    scores_df = queries.language_model_scores(spark, damaged_dir)
    assert_rows_equal(scores_df.drop("score", "bits_per_byte"), expected)


def test_near_duplicates_match_all_pairs_comparison(spark, damaged_dir, texts):
    def compute_simhash(text):
        words = split_words(ascii_lower(text))
        shingle_starts = range(max(len(words) - 2, bool(words)))
        hashes = [
            xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
            for i in shingle_starts
        ]
        bit_counts = (
            np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
        ).sum(0)
        return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))

    simhashes = {doc_id: compute_simhash(text) for doc_id, text in texts}
    edges = [
        (src, dst)
        for src in simhashes
        for dst in simhashes
        if (simhashes[src] ^ simhashes[dst]).bit_count() <= 3
    ]
    component_ids = {doc_id: doc_id for doc_id in simhashes}
    while updates := {
        src: component_ids[dst]
        for src, dst in edges
        if component_ids[dst] < component_ids[src]
    }:
        component_ids |= updates
    expected = [
        (doc_id, f"{simhashes[doc_id]:016x}", component_ids[doc_id])
        for doc_id, _ in texts
    ]
    assert_rows_equal(queries.near_duplicate_components(spark, damaged_dir), expected)


def test_packed_pieces_cover_all_tokens_without_gaps(spark, damaged_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected, sequence_lengths = [], defaultdict(int)
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append(
                (doc_id, piece_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    pieces = collect_rows(queries.packed_pieces(spark, damaged_dir))
    assert_rows_equal([piece[:5] for piece in pieces], expected)
    for *_, length, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[-1]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths.values()) / 2048
    )
