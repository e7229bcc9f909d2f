"""Bloom filtering to separate out rows with no join match before any shuffle."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from clickloom.functions.keys import unique_column_name

# The Bloom filter uses one 64-bit word for every four keys, capped at 32 MB.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4
MAX_FILTER_WORDS = 2**22
WORDS_PER_TASK = 2**13


def with_bloom_filter_flag(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag rows whose keys may be in the materialized ``lookup_df``. False positives are rare.

    Uses a broadcast Bloom filter of bounded size, so ``df`` is not shuffled. Beyond about 30 million
    keys the false positive rate rises, which costs time but never causes false negatives.
    """
    num_words = min(
        max(math.ceil(lookup_df.count() / KEYS_PER_WORD), 1), MAX_FILTER_WORDS
    )
    key_hash = xxhash64(*join_keys)
    word_index = shiftrightunsigned(key_hash, 32) % num_words
    bit_masks = [_bit_mask(shiftright(key_hash, 6 * i)) for i in range(BITS_PER_KEY)]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)

    index_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    bloom_df = lookup_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    coalesced_df = bloom_df.coalesce(math.ceil(num_words / WORDS_PER_TASK))
    probed_df = df.join(broadcast(coalesced_df), word_index == col(index_col), "left")
    might_contain = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.withColumn(flag_col, might_contain).drop(index_col, bits_col)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches in the materialized ``lookup_df``."""
    flag_col = unique_column_name(df, "possible")
    flagged_df = with_bloom_filter_flag(df, lookup_df, join_keys, flag_col)
    return flagged_df.filter(col(flag_col)).drop(flag_col), flagged_df.filter(
        ~col(flag_col)
    ).drop(flag_col)


def _bit_mask(hash_value: Column) -> Column:
    """Return a long with one bit set, at the index given by the low six bits of ``hash_value``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), hash_value.bitwiseAND(63).cast("int")
    )
