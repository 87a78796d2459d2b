"""A DataFrame-backed blocked Bloom filter for pruning non-matching rows before a shuffle.

A key sets one bit in each of the eight 64-bit words of a single block (Putze, Sanders and Singler,
2007), so building takes one aggregation by block and probing takes one lookup.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.columns import unique_column_name

WORDS_PER_BLOCK = 8
MAX_BLOCKS = 1 << 19


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter, stored as one (``block``, ``words``) row per non-empty block."""

    blocks: DataFrame
    num_blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Column,
        bits_per_key: int = 12,
        max_blocks: int = MAX_BLOCKS,
    ) -> "BloomFilter":
        """Build a filter from the keys in ``df``.

        Twelve bits per key give a false positive rate under 1%. The filter is broadcast, so it is
        capped at ``max_blocks`` blocks of 64 bytes. Exceeding that capacity only raises the false
        positive rate.
        """
        required_blocks = math.ceil(df.count() * bits_per_key / (64 * WORDS_PER_BLOCK))
        num_blocks = min(max(required_blocks, 1), max_blocks)
        one = F.lit(1).cast("long")
        words = [
            F.bit_or(F.call_function("shiftleft", one, bit)) for bit in _key_bits(key)
        ]
        blocks_df = df.groupBy(_block_index(key, num_blocks)).agg(F.array(*words))
        return cls(blocks_df.toDF("block", "words"), num_blocks)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and rows whose key is definitely not.

        The key must have the same data type as the key used to build the filter.
        """
        block_col = unique_column_name(df, "block")
        words_col = unique_column_name(df, "words")
        blocks_df = F.broadcast(self.blocks.toDF(block_col, words_col))
        joined_df = df.join(
            blocks_df, _block_index(key, self.num_blocks) == F.col(block_col), "left"
        )
        bit_checks = (
            F.bit_get(F.col(words_col)[i], bit) == 1
            for i, bit in enumerate(_key_bits(key))
        )
        might_contain = F.coalesce(reduce(and_, bit_checks), F.lit(False))
        candidate_df = joined_df.where(might_contain)
        unmatched_df = joined_df.where(~might_contain)
        return candidate_df.drop(block_col, words_col), unmatched_df.drop(
            block_col, words_col
        )


def _block_index(key: Column, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _key_bits(key: Column) -> list[Column]:
    """Return the key's bit position in each word, from successive 6-bit slices of a second hash."""
    second_hash = F.xxhash64(key, F.lit(1))
    shifted_hashes = (F.shiftright(second_hash, 6 * i) for i in range(WORDS_PER_BLOCK))
    return [shifted.bitwiseAND(63).cast("int") for shifted in shifted_hashes]
