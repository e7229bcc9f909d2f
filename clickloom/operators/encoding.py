"""Dense integer codes for categorical columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickloom import storage
from clickloom.operators.lookups import left_join_lookup
from clickloom.operators.ranking import with_position


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column, value, count) for the non-null values of integer columns, in one pass."""
    unpivoted = df.unpivot([], list(columns), "column", "value")
    return unpivoted.filter(col("value").isNotNull()).groupBy("column", "value").count()


def with_dense_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_code``, a zero-based ordinal encoding of each column in numeric order."""
    counts = storage.stage(value_counts(df, columns))
    codes = storage.stage(with_position(counts, ["value"], ["column"], name="code"))
    cardinalities = dict(codes.groupBy("column").count().collect())
    encoded = df
    for column in columns:
        lookup = codes.filter(col("column") == column).select(
            col("value").cast(df.schema[column].dataType).alias(column),
            col("code").cast("int").alias(f"{column}_code"),
        )
        encoded = left_join_lookup(
            encoded,
            lookup,
            [column],
            table_rows=cardinalities.get(column, 0),
            keys_like=df,
        )
    return encoded
