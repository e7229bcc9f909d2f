"""Jobs that store, subset and profile the click log."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count

from clickloom import storage
from clickloom.functions.constants import create_small_df
from clickloom.operators.duplicates import with_duplicate_flags
from clickloom.operators.features import add_features
from clickloom.operators.folds import take_range
from clickloom.operators.ranking import with_position
from clickloom.plans.feature_sets import NEXT_GAP
from clickloom.sources.tables import (
    CATEGORY_COLUMNS,
    CLICK_FIELDS,
    CLICK_KEY,
    FILE_ORDER,
    LABEL,
    SPLITS,
    TIME_ORDER,
    VISITOR_KEY,
    check_schema,
    read_clicks,
    read_table,
    with_time_fields,
)


def build_click_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a single table of all clicks with their global row position and time fields.

    Validates each input schema, then overwrites ``clicks/``, partitioned by split.
    """
    for split in SPLITS:
        check_schema(spark, input_dir, f"{split}_clicks")
    numbered = with_position(read_clicks(spark, input_dir), FILE_ORDER)
    store = with_time_fields(
        numbered.select(*CLICK_KEY, "row_pos", *CLICK_FIELDS, LABEL)
    )
    return storage.write_table(
        store, f"{storage.output_folder(spark, output_dir)}/clicks", "split"
    )


def row_range(
    spark: SparkSession,
    input_dir: str,
    *,
    from_end: Fraction = Fraction(75, 185),
    length: Fraction = Fraction(25, 185),
    holdout: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Select a range of training clicks by position and mark its last rows as the holdout set.

    ``from_end`` and ``length`` are fractions of the log; ``holdout`` is a fraction of the range.
    """
    clicks = read_table(spark, input_dir, "train_clicks")
    total_rows = clicks.count()
    start = total_rows - math.floor(total_rows * from_end)
    size = math.floor(total_rows * length)
    return take_range(clicks, start, size, math.floor(size * holdout))


def flag_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag duplicate test clicks and whether each has a later duplicate."""
    flagged = with_duplicate_flags(read_table(spark, input_dir, "test_clicks"))
    return flagged.select("click_id", "is_duplicate", "has_later_copy")


def preview_next_click(
    spark: SparkSession, input_dir: str, *, rows: int = 30
) -> DataFrame:
    """Return the first rows of the log, with next-click gaps computed over the full log.

    Scans the full log but shuffles only the clicks of visitors in the preview.
    """
    clicks = read_clicks(spark, input_dir)
    head = storage.stage(
        clicks.orderBy(*FILE_ORDER).limit(rows).select(*CLICK_KEY, *CLICK_FIELDS)
    )
    events = clicks.select("split", *VISITOR_KEY, *TIME_ORDER)
    visitor_events = events.join(broadcast(head), list(VISITOR_KEY), "semi")
    gaps = add_features(storage.stage(visitor_events), [NEXT_GAP]).select(
        *CLICK_KEY, NEXT_GAP.name
    )
    return head.join(gaps, list(CLICK_KEY), "left")


def split_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute row count, install rate and vocabulary sizes (max code + 1) per split and 'all'."""
    domain_sizes = [
        (F.max(c).cast("long") + 1).alias(f"{c}_domain") for c in CATEGORY_COLUMNS
    ]
    profile = (
        read_clicks(spark, input_dir)
        .rollup("split")
        .agg(
            count("*").alias("clicks"),
            F.sum(LABEL).alias("installs"),
            avg(LABEL).alias("install_rate"),
            *domain_sizes,
        )
        .fillna("all", "split")
    )
    all_splits = create_small_df(
        spark, [(split,) for split in (*SPLITS, "all")], "split string"
    )
    return all_splits.join(profile, "split", "left").fillna(0, "clicks")


def hour_band_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each split's hourly click distribution to check the bands against the test period."""
    grouped = read_clicks(spark, input_dir).groupBy("split", "hour", "band")
    counts = grouped.agg(count("*").alias("clicks"))
    split_size = F.sum("clicks").over(Window.partitionBy("split"))
    return counts.withColumn("share", col("clicks") / split_size)
