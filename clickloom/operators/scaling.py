"""Imputation and scaling using global statistics, embedded in the query plan as literals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, try_divide

# Sentinel for missing values. It is less than any code, count, gap or variance.
MISSING = -1

Ranges = Mapping[str, Sequence[float | None]]


def impute_and_scale(
    df: DataFrame, impute_cols: Sequence[str] = (), scale_cols: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls in ``impute_cols`` with the column mean and divide ``scale_cols`` by their maximum.

    The result is null for an all-null column and for a scaled column whose maximum is 0.
    """
    means = [avg(name).alias(name) for name in impute_cols]
    maxima = [F.max(name).alias(name) for name in scale_cols]
    stats = df.agg(*means, *maxima).first().asDict()
    literals = {name: lit(value).cast("double") for name, value in stats.items()}
    return df.withColumns(
        {name: coalesce(name, literals[name]) for name in impute_cols}
        | {name: try_divide(name, literals[name]) for name in scale_cols}
    )


def fit_ranges(df: DataFrame, columns: Sequence[str]) -> Ranges:
    """Return each column's minimum and maximum."""
    range_exprs = [array(F.min(name), F.max(name)).alias(name) for name in columns]
    return df.agg(*range_exprs).first().asDict()


def scale_to_ranges(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Min-max scale each fitted range to 0..1 without clipping. A zero width is treated as 1."""
    scaled_columns = {}
    for name, (min_value, max_value) in ranges.items():
        if min_value is None:
            scaled_columns[name] = lit(None).cast("double")
        else:
            scaled_columns[name] = (col(name) - float(min_value)) / float(
                max_value - min_value or 1
            )
    return df.withColumns(scaled_columns)
