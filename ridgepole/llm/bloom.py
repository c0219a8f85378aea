"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) built with DataFrame operations.

Each key hashes to one 256-bit block and sets two bits in each of its four words. The filter is
built with a bitwise OR per block, which allows map-side aggregation. A probe reads a single block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgepole.runtime import materialize

BITS_PER_KEY = 16
# Blocks are broadcast, so cap them at 32 MB. Additional keys only raise the false positive rate.
MAX_BLOCKS = 2**20

_WORDS = range(4)
_BLOCK_BITS = 64 * len(_WORDS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter on the ``key`` column, stored as non-empty blocks and a total block count."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame, max_blocks: int = MAX_BLOCKS) -> BlockedBloomFilter:
        """Build a filter from all values in the ``key`` column."""
        num_blocks = min(
            max(math.ceil(keys_df.count() * BITS_PER_KEY / _BLOCK_BITS), 1), max_blocks
        )
        word_aggs = [
            F.expr(f"bit_or({_bit_mask_expr(word)}) AS bloom_word_{word}")
            for word in _WORDS
        ]
        blocks_df = keys_df.groupBy(
            F.expr(f"{_block_index_expr(num_blocks)} AS bloom_block")
        ).agg(*word_aggs)
        return cls(materialize(blocks_df), num_blocks)

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` matches the filter. May include false positives."""
        bit_checks = [
            f"(bloom_word_{word} & {_bit_mask_expr(word)}) = {_bit_mask_expr(word)}"
            for word in _WORDS
        ]
        join_condition = " AND ".join(
            [f"bloom_block = {_block_index_expr(self.size)}", *bit_checks]
        )
        return df.join(F.broadcast(self.blocks), F.expr(join_condition), "left_semi")


def _block_index_expr(num_blocks: int) -> str:
    return f"pmod(xxhash64(key), {num_blocks})"


def _bit_mask_expr(word: int) -> str:
    bit_positions = (
        f"int(shiftright(xxhash64(key, 1), {12 * word + shift}) & 63)"
        for shift in (0, 6)
    )
    return (
        "("
        + " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        + ")"
    )
