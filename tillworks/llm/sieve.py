"""Prefilter a table of long texts with a Bloom filter, without shuffling that table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillworks.llm.columns import unique_column_name

# Maximum number of 64-bit words in the filter. Bounds the broadcast size regardless of key count.
BLOOM_FILTER_WORDS = 1 << 20
BITS_PER_KEY = 3


def bloom_filter_candidates(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys_df``, plus false positives for a later join to drop.

    Uses a blocked Bloom filter. The false positive rate is about 5% at ten million keys. With
    many more, the filter stops being selective but remains correct.
    """
    filter_df, might_contain, helper_columns = _build_bloom_filter(df, keys_df, key)
    return df.join(filter_df, might_contain).drop(*helper_columns)


def bloom_filter_non_matches(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows that ``bloom_filter_candidates`` excludes. None has a key in ``keys_df``."""
    filter_df, might_contain, _ = _build_bloom_filter(df, keys_df, key)
    return df.join(filter_df, might_contain, "left_anti")


def _build_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, Column, list[str]]:
    word_column = unique_column_name(df, "word")
    bits_column = unique_column_name(df, "bits")
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 32), lit(BLOOM_FILTER_WORDS))
    key_mask = lit(0)
    for i in range(BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        key_mask = key_mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    filter_df = keys_df.groupBy(word_index.alias(word_column)).agg(
        bit_or(key_mask).alias(bits_column)
    )
    might_contain = (word_index == col(word_column)) & (
        col(bits_column).bitwiseAND(key_mask) == key_mask
    )
    return broadcast(filter_df), might_contain, [word_column, bits_column]
