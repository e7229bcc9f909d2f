"""Many-to-one lookup joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from clickloom import storage
from clickloom.functions.keys import key_hash, quoted
from clickloom.operators.sieve import split_by_bloom_filter
from clickloom.operators.slices import repartition_by_keys, find_cuts, rows_per_task

BROADCAST_VALUES_SETTING = "spark.clickloom.broadcastValues"
BROADCAST_VALUES = 4_000_000

_SALT = "_salt"
_FOUND = "_found"


def left_join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    table_rows: int | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to a materialized lookup with one narrow row per key. Null keys never match.

    The lookup is broadcast if it has at most ``spark.clickloom.broadcastValues`` values in total.
    Otherwise both sides are shuffled, with each hot key salted across as many tasks as it needs.
    Pass ``table_rows`` to avoid counting the lookup, and ``keys_like`` to detect hot keys on a
    cheaper DataFrame with the same keys as ``df``. The partition count is increased if the join is
    too large for the session's shuffle partitions.
    """
    table_rows = lookup_df.count() if table_rows is None else table_rows
    if _fits_broadcast(lookup_df, table_rows):
        return df.join(broadcast(lookup_df), list(join_keys), "left")

    spark = df.sparkSession
    keys_df = df if keys_like is None else keys_like
    cuts = find_cuts(
        keys_df,
        join_keys,
        order=(),
        added_columns=len(df.columns) - len(keys_df.columns),
    )
    salt_counts = create_map(
        *[lit(n) for pair in cuts.per_group().items() for n in pair]
    )
    num_salts = when(
        cuts.is_cut(), salt_counts.cast("map<long,long>")[key_hash(join_keys)]
    ).otherwise(1)
    salted_df = df.withColumn(
        _SALT, pmod(xxhash64(*map(quoted, df.columns)), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    num_partitions = math.ceil(
        cuts.load + table_rows / rows_per_task(spark, len(lookup_df.columns))
    )
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        salted_df, replicated_df = (
            repartition_by_keys(side, num_partitions, *join_keys, _SALT)
            for side in (salted_df, replicated_df)
        )
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, _SALT], "left"
    ).drop(_SALT)


def inner_join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Like :func:`left_join_lookup`, but drop unmatched rows, nearly all before any shuffle."""
    table_rows = lookup_df.count()
    if not _fits_broadcast(lookup_df, table_rows):
        df = storage.stage(split_by_bloom_filter(df, lookup_df, join_keys)[0])
    joined_df = left_join_lookup(
        df, lookup_df.withColumn(_FOUND, lit(True)), join_keys, table_rows=table_rows
    )
    return joined_df.filter(_FOUND).drop(_FOUND)


def _fits_broadcast(lookup_df: DataFrame, table_rows: int) -> bool:
    threshold = int(
        lookup_df.sparkSession.conf.get(BROADCAST_VALUES_SETTING, str(BROADCAST_VALUES))
    )
    return table_rows * len(set(lookup_df.columns) - {_FOUND}) <= threshold
