"""Sliding-window SimHash and multi-index hashing for Hamming search, as Spark expressions."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_count,
    concat,
    expr,
    shiftleft,
    shiftright,
    transform,
)

_HALF_BITS = 32


@dataclass(frozen=True)
class PackedBitCounters:
    """Counts how many hashes in a window have each of the 64 bits set, for all bits in parallel.

    The counters are packed into a few integers, called lanes. Lanes can be added and subtracted,
    so the fingerprint of a window of any length can be computed from two prefix sums.

    Attributes:
        longest: The maximum number of hashes in a window.
    """

    longest: int

    @property
    def _counter_bits(self) -> int:
        return self.longest.bit_length()

    @property
    def _layout(self) -> list[tuple[int, int]]:
        """Each lane's bit offset, and a mask with the lowest bit of each of its counters set."""
        return [
            (
                half_offset + offset,
                sum(
                    1 << bit
                    for bit in range(0, _HALF_BITS - offset, self._counter_bits)
                ),
            )
            for half_offset in (0, _HALF_BITS)
            for offset in range(self._counter_bits)
        ]

    def lanes(self, hash_value: Column) -> list[Column]:
        """Return the packed counter increments for one hash, with one column per lane."""
        return [
            shiftright(hash_value, offset).bitwiseAND(mask)
            for offset, mask in self._layout
        ]

    def fingerprint(self, lane_sums: Sequence[Column], window_size: Column) -> Column:
        """Compute the SimHash from lane sums: bits set in over half of ``window_size`` hashes."""
        top_bit = self._counter_bits - 1
        # The bias sets a counter's top bit if and only if its count is a majority.
        bias = 2**top_bit - 1 - shiftright(window_size.cast("long"), 1)
        majority_bits = (
            shiftleft(
                shiftright(lane_sum + bias * mask, top_bit).bitwiseAND(mask), offset
            )
            for lane_sum, (offset, mask) in zip(lane_sums, self._layout)
        )
        return reduce(lambda acc, bits: acc.bitwiseOR(bits), majority_bits)


@dataclass(frozen=True)
class MultiIndexHasher:
    """Finds all fingerprints within a Hamming ``radius`` using equi-joins (Norouzi et al., 2012).

    Two such fingerprints have at least one block that differs by at most ``radius // blocks`` bits.
    The index stores all those variants of each block, so a probe only needs its own blocks.
    """

    radius: int
    blocks: int

    def __post_init__(self) -> None:
        if not 2 <= self.blocks <= 64:
            raise ValueError(f"64 bits cannot be split into {self.blocks} blocks.")

    def probe_keys(self, fingerprint: Column) -> Column:
        """Return one join key per fingerprint block, with the block index in the upper 32 bits."""
        return array(
            *(self._key(fingerprint, block_index) for block_index in range(self.blocks))
        )

    def index_keys(self, fingerprint: Column) -> Column:
        """Return every probe key that must match ``fingerprint``."""

        def build_variant_keys(block_index: int) -> Column:
            flip_masks = (
                sum(1 << bit for bit in bits)
                for num_flips in range(self.radius // self.blocks + 1)
                for bits in combinations(range(len(self._bits(block_index))), num_flips)
            )
            key = self._key(fingerprint, block_index)
            masks_sql = ", ".join(map(str, flip_masks))
            return transform(
                expr(f"array({masks_sql})"), lambda mask: key.bitwiseXOR(mask)
            )

        return concat(*map(build_variant_keys, range(self.blocks)))

    def is_first_hit(self, key: Column, diff_bits: Column) -> Column:
        """Check that a pair joined on ``key`` is within the radius and matches no earlier block."""
        block_index = shiftright(key, _HALF_BITS)
        block_radius = self.radius // self.blocks
        no_earlier_match = (
            (block_index <= earlier_index)
            | (bit_count(self._block(diff_bits, earlier_index)) > block_radius)
            for earlier_index in range(self.blocks - 1)
        )
        return reduce(
            operator.and_, no_earlier_match, bit_count(diff_bits) <= self.radius
        )

    def _bits(self, block_index: int) -> range:
        return range(
            64 * block_index // self.blocks, 64 * (block_index + 1) // self.blocks
        )

    def _block(self, value: Column, block_index: int) -> Column:
        bits = self._bits(block_index)
        return shiftright(value, bits.start).bitwiseAND(2 ** len(bits) - 1)

    def _key(self, fingerprint: Column, block_index: int) -> Column:
        return self._block(fingerprint, block_index) + (block_index << _HALF_BITS)
