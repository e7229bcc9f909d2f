"""Jobs that update stored features incrementally instead of recomputing them.

Each split is one batch. A rerun with the same output directory loads only the missing batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom import storage
from clickloom.operators.incremental import AppUsage, NextClicks
from clickloom.sources.tables import SPLITS, read_clicks


def refresh_group_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: Sequence[str] = SPLITS,
) -> DataFrame:
    """Merge each batch into the per-(ip, app) statistics stored in ``app_usage/``."""
    app_usage = AppUsage(spark, f"{storage.output_folder(spark, output_dir)}/app_usage")
    for split in batches:
        app_usage.add(split, read_clicks(spark, input_dir, [split]))
    return app_usage.read()


def refresh_next_click(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: Sequence[str] = SPLITS,
) -> DataFrame:
    """Merge each batch into the next-click gaps in ``next_clicks/``, updating affected clicks."""
    next_clicks = NextClicks(
        spark, f"{storage.output_folder(spark, output_dir)}/next_clicks"
    )
    for split in batches:
        next_clicks.add(split, read_clicks(spark, input_dir, [split]))
    return next_clicks.read()
