"""Bloom filtering to identify rows that cannot match in a join, before they are shuffled.

A blocked Bloom filter is built from the other side's join keys and broadcast. It has at most
``BLOOM_FILTER_SLOTS`` rows, regardless of the number of keys. There are no false negatives, but the false
positive rate is about 1% at 13 million keys, so an exact join must follow.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

BLOOM_FILTER_SLOTS = 2**19
MAY_MATCH_COL = "_may_match"

# Each key sets one bit in every 64-bit word of its slot.
_WORD_COLUMNS = [f"_word_{i}" for i in range(4)]


def sifted(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add ``MAY_MATCH_COL``, which is false only if no row of ``keys_df`` matches on the ``on`` columns."""
    # Cast to the same type so equal keys hash identically on both sides.
    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType.simpleString()) for name in on)
    )
    slot_col = {"_slot": pmod("_key_hash", lit(BLOOM_FILTER_SLOTS))}
    word_aggs = (
        bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(_WORD_COLUMNS)
    )
    bloom_filter = (
        keys_df.select(key_hash.alias("_key_hash"))
        .withColumns(slot_col)
        .groupBy("_slot")
        .agg(*word_aggs)
    )
    all_bits_set = reduce(
        and_,
        (
            col(word).bitwiseAND(_bit_mask(i)) != 0
            for i, word in enumerate(_WORD_COLUMNS)
        ),
    )
    joined = (
        df.withColumn("_key_hash", key_hash)
        .withColumns(slot_col)
        .join(broadcast(bloom_filter), "_slot", "left")
    )
    return joined.select(
        *df.columns, all_bits_set.eqNullSafe(True).alias(MAY_MATCH_COL)
    )


def _bit_mask(word_index: int) -> Column:
    return expr(
        f"shiftleft(1L, int(shiftrightunsigned(_key_hash, {58 - 6 * word_index}) & 63))"
    )
