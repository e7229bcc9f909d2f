"""Joins that minimize shuffled text and handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clickloom.functions.keys import unique_column_name
from clickloom.llm.frames import get_shuffle_partitions
from clickloom.operators.sieve import split_by_bloom_filter

GROUP_SIZE = "group_size"

# Any key outside the top MAX_HOT_KEYS accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 50_000
ROWS_PER_SALT = 100


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join with a stored table, using a Bloom filter to avoid shuffling known non-matches."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, keys)
    return unmatched_df.unionByName(
        candidates_df.join(lookup_df.select(*keys), list(keys), "left_anti")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting hot keys to reduce skew.

    ``salt_by`` distinguishes rows that share a key. Key counts come from ``sizes`` (``lookup_df``
    by default) if it has a ``group_size`` column, in which case it must have one row per key.
    Otherwise they are computed from ``df``.
    """
    hot_key_col, num_salts_col, salt_col = (
        unique_column_name(df, name) for name in ("hot_key", "salts", "salt")
    )
    key_hash = xxhash64(*keys)
    sizes = lookup_df if sizes is None else sizes
    if GROUP_SIZE in sizes.columns:
        sizes = sizes.select(key_hash.alias(hot_key_col), GROUP_SIZE)
    else:
        sizes = df.groupBy(key_hash.alias(hot_key_col)).agg(
            count("*").alias(GROUP_SIZE)
        )
    required_salts = least(
        ceil(col(GROUP_SIZE) / ROWS_PER_SALT), lit(get_shuffle_partitions(df))
    )
    hot_keys_df = (
        sizes.filter(col(GROUP_SIZE) > ROWS_PER_SALT)
        .orderBy(desc(GROUP_SIZE), hot_key_col)
        .limit(MAX_HOT_KEYS)
        .select(hot_key_col, required_salts.alias(num_salts_col))
    )

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            broadcast(hot_keys_df), key_hash == col(hot_key_col), "left"
        )
        return joined_df.withColumn(salt_col, salt).drop(hot_key_col, num_salts_col)

    num_salts = coalesce(num_salts_col, lit(1))
    salted_df = with_salt(df, pmod(xxhash64(salt_by), num_salts))
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def join_group_members(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Inner-join with the stored ``groups_df``, dropping most unmatched rows before the shuffle."""
    return salted_join(
        split_by_bloom_filter(df, groups_df, keys)[0], groups_df, keys, salt_by
    )
