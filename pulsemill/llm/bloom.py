"""A blocked Bloom filter that is built by an aggregation and probed by a broadcast join."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from pulsemill.skew.lookup import Lookup
from pulsemill.workspace import materialize

# A block is one cache line of eight words. Each key sets one bit per word.
_WORD_COLUMNS = tuple(f"_bloom_word{i}" for i in range(8))
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
_BLOCK = "_bloom_block"
_KEY = "_bloom_key"
_MAY_MATCH = "_bloom_may_match"


@dataclass(frozen=True)
class BlockedBloomFilter:
    """An approximate membership filter with possible false positives but no false negatives.

    Attributes:
        table: One row per non-empty block.
        blocks: The number of blocks, which bounds the number of broadcast rows.
    """

    table: DataFrame
    blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key_col: str, bits_per_key: int = 32, max_bytes: int = 2**26
    ) -> "BlockedBloomFilter":
        """Build a filter on a column. Once capped at ``max_bytes``, more keys make it denser."""
        target_blocks = df.count() * bits_per_key // _BLOCK_BITS
        num_blocks = max(1, min(target_blocks, max_bytes * 8 // _BLOCK_BITS))
        block, masks = _get_block_and_bits(key_col, num_blocks)
        words = (bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, masks))
        return cls(materialize(df.groupBy(block.alias(_BLOCK)).agg(*words)), num_blocks)

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add the boolean ``output_col``, which is false only if the key is definitely absent."""
        block, masks = _get_block_and_bits(key_col, self.blocks)
        all_bits_set = reduce(
            operator.and_,
            (
                col(word).bitwiseAND(mask) != 0
                for word, mask in zip(_WORD_COLUMNS, masks)
            ),
        )
        return (
            df.withColumn(_BLOCK, block)
            .join(broadcast(self.table), _BLOCK, "left")
            .withColumn(output_col, coalesce(all_bits_set, lit(False)))
            .drop(_BLOCK, *_WORD_COLUMNS)
        )


class BloomFilteredLookup(Lookup):
    """A lookup for selective joins, where few rows match.

    If the table is too large to broadcast, a Bloom filter of its join keys is broadcast instead,
    and only the rows that pass the filter are shuffled.
    """

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        if self.is_broadcast:
            return super().attach(df, how)
        candidates_df, unmatched_df = self._sift(df)
        joined_df = super().attach(candidates_df, how)
        return (
            joined_df
            if how == "inner"
            else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        )

    def exclude(self, df: DataFrame) -> DataFrame:
        if self.is_broadcast:
            return super().exclude(df)
        candidates_df, unmatched_df = self._sift(df)
        return super().exclude(candidates_df).union(unmatched_df)

    def _sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate matches and definite non-matches."""
        key_hash = xxhash64(*self.keys).alias(_KEY)
        probed_df = BlockedBloomFilter.of(self.table.select(key_hash), _KEY).probe(
            df.select("*", key_hash), _KEY, _MAY_MATCH
        )
        may_match = col(_MAY_MATCH)
        return tuple(
            probed_df.filter(condition).drop(_KEY, _MAY_MATCH)
            for condition in (may_match, ~may_match)
        )


def _get_block_and_bits(key_col: str, num_blocks: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and its bit mask for each word."""
    key_hash = xxhash64(key_col)
    one = lit(1).cast("long")
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(len(_WORD_COLUMNS))
    )
    masks = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return pmod(xxhash64(key_hash), lit(num_blocks)), masks
