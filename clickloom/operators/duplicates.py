"""Duplicate click detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from clickloom.operators import specs
from clickloom.operators.features import add_features
from clickloom.sources.tables import CLICK_FIELDS


def with_duplicate_flags(
    clicks: DataFrame, fields: Sequence[str] = CLICK_FIELDS
) -> DataFrame:
    """Add ``is_duplicate`` and ``has_later_copy`` (ordered by click_id), using null-safe equality."""
    with_counts = add_features(
        clicks.withColumn("_click", struct(*fields)),
        [
            specs.row_count("_click").named("_copies"),
            specs.after("_click").named("_later"),
        ],
        order=["click_id"],
        time="click_id",
        entity="_click",
    )
    return with_counts.select(
        *clicks.columns,
        (col("_copies") > 1).alias("is_duplicate"),
        (col("_later") > 0).alias("has_later_copy"),
    )
