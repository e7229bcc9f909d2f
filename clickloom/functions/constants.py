"""Helpers for moving small, bounded lists between Python and Spark."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, arrays_zip, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

MAX_CATALOGUE_ROWS = 1_000


def struct_array_literal(rows: Iterable[Sequence], schema: StructType | str) -> Column:
    """Build an array of structs from one literal, keeping the query plan small at any length."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return from_json(lit(rows_json), ArrayType(schema))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few report rows."""
    return spark.range(1, numPartitions=1).select(
        inline(struct_array_literal(rows, schema))
    )


def unpivot_columns(labels: Sequence[str], columns: Sequence[Column | str]) -> Column:
    """Unpivot each column into a (label, value as double) row. Labels may be any string."""
    label_array = lit(list(labels)).cast("array<string>")
    return inline(arrays_zip(label_array, array(*columns).cast("array<double>")))


def collect_catalogue(df: DataFrame) -> list[Row]:
    """Collect a model or feature catalogue, sorted by its first column.

    Raises ``ValueError`` if it has more than ``MAX_CATALOGUE_ROWS`` rows.
    """
    rows = df.limit(MAX_CATALOGUE_ROWS + 1).collect()
    if len(rows) > MAX_CATALOGUE_ROWS:
        raise ValueError(
            f"more than {MAX_CATALOGUE_ROWS} entries with columns {df.columns}"
        )
    return sorted(rows, key=lambda row: row[0])
