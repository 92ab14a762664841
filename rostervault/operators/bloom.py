"""A Bloom filter stored as a DataFrame, so that it can exceed a single machine's memory.

This is a split-block filter (Putze, Sanders and Singler, 2007): a key hashes to one block of eight
64-bit words and sets one bit in each. Each block is a row, built by an aggregation and probed by a
join. Key columns must have the same types when building and probing.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    xxhash64,
)

from rostervault.functions.keys import hash_bucket
from rostervault.operators.skew import broadcast_if_small, fields_fit_broadcast

# Gives a false positive rate of about 0.5%.
BITS_PER_KEY = 12
_WORD_COLUMNS = [f"word_{i}" for i in range(8)]


def build_filter(
    df: DataFrame, keys: Sequence[str], bits_per_key: int = BITS_PER_KEY
) -> DataFrame:
    """Build a Bloom filter over ``keys`` and return its non-empty blocks with ``block_count``."""
    block_count = _block_count(df.count(), bits_per_key)
    word_aggs = [
        bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, _bits(keys))
    ]
    blocks = df.groupBy(hash_bucket(keys, block_count).alias("block")).agg(*word_aggs)
    return blocks.withColumn("block_count", lit(block_count).cast("bigint"))


def filter_fits_broadcast(key_count: int) -> bool:
    """Return whether `probe_filter` can probe a filter of ``key_count`` keys without a shuffle."""
    return fields_fit_broadcast(
        len(_WORD_COLUMNS) + 2, _block_count(key_count, BITS_PER_KEY)
    )


def probe_filter(
    df: DataFrame, blocks: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag rows whose key might be in the filter. There are no false negatives."""
    first_block = blocks.select("block_count").first()
    if first_block is None:
        return df.withColumn(flag_col, lit(False))
    block_count = first_block.block_count
    is_set = [
        col(word).bitwiseAND(mask) != 0
        for word, mask in zip(_WORD_COLUMNS, _bits(keys))
    ]
    return (
        df.withColumn("block", hash_bucket(keys, block_count))
        .join(broadcast_if_small(blocks, block_count), "block", "left")
        .select(*df.columns, coalesce(reduce(and_, is_set), lit(False)).alias(flag_col))
    )


def _block_count(key_count: int, bits_per_key: int) -> int:
    return key_count * bits_per_key // (64 * len(_WORD_COLUMNS)) + 1


def _bits(keys: Sequence[str]) -> list[Column]:
    digest = xxhash64(*keys, lit("bits"))
    positions = (
        shiftright(digest, 6 * i).bitwiseAND(63) for i in range(len(_WORD_COLUMNS))
    )
    one = lit(1).cast("bigint")
    return [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
