"""Column expressions for grouping keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, when, xxhash64

UNKEYED_HASH = 0


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when none of the columns is null."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "TRUE"
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a deterministic 64-bit hash of the keys, or a constant if there are no keys."""
    return xxhash64(*keys) if keys else lit(UNKEYED_HASH).cast("long")


def non_foldable_zero(columns: Sequence[str]) -> Column:
    """Return a zero that Spark cannot constant-fold, for use as a window partition key.

    Spark optimises away a literal key, which removes the window's partitioning.
    """
    return pmod(F.hash(*columns), lit(1))


def hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Return a stable bucket in ``0..num_buckets - 1``, or null if any key column is null."""
    return when(all_not_null(keys), pmod(key_hash(keys), lit(num_buckets)))
