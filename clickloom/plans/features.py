"""Feature engineering jobs that enrich clicks with model features.

Features are computed over all the splits that a job reads, because groups span splits. No feature
uses the label.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom import storage
from clickloom.operators.encoding import with_dense_codes
from clickloom.operators.features import add_features
from clickloom.operators.folds import with_fold
from clickloom.operators.scaling import MISSING, fit_ranges, scale_to_ranges
from clickloom.operators.specs import cumcount, count, next_gap, count_distinct, var
from clickloom.plans import feature_sets
from clickloom.sources.feature_store import load_or_compute
from clickloom.sources.tables import (
    CATEGORY_COLUMNS,
    CLICK_KEY,
    SCORED_SPLITS,
    read_clicks,
)

APP_USAGE_SPECS = (
    count("channel", "ip", "app"),
    count_distinct("channel", "ip"),
    var("channel", "ip", "app"),
    cumcount("ip", "app"),
    next_gap("ip", "app", wrap_days=True),
)


def features_main(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the 34 main features: counts, distinct counts, variances, running counts and gaps."""
    return feature_sets.MAIN.build(read_clicks(spark, input_dir))


def features_group_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build 22 features: counts, distinct counts, running counts, moments and a next-click gap."""
    return feature_sets.GROUP_STATS.build(read_clicks(spark, input_dir))


def features_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build 24 features: group statistics, and next- and previous-click gaps on five keys."""
    return feature_sets.GAPS.build(read_clicks(spark, input_dir))


def features_wide_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build 35 features including eleven click gaps, some on heavily skewed keys."""
    return feature_sets.WIDE_GAPS.build(read_clicks(spark, input_dir))


def features_hourly_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build 20 features: counts by IP, placement, weekday, hour and band, and next-click gap."""
    return feature_sets.HOURLY_COUNTS.build(read_clicks(spark, input_dir))


def features_simple_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build 18 features: raw click fields, counts down to the minute, and next-click gap."""
    return feature_sets.SIMPLE_COUNTS.build(read_clicks(spark, input_dir))


def features_neural_embedding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build 11 embedding network inputs: codes, time fields, three counts and an imputed gap."""
    return feature_sets.NEURAL_EMBEDDING.build(read_clicks(spark, input_dir))


def features_neural_dense(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build 14 dense network inputs: codes, time fields, six scaled counts and an imputed gap."""
    return feature_sets.NEURAL_DENSE.build(read_clicks(spark, input_dir))


def feature_cache(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return fifteen of the main features, computing only those that are not yet cached.

    Caches them under ``feature_store/`` and lists the reused and computed features in ``report/``.
    """
    output_path = storage.output_folder(spark, output_dir)
    clicks = read_clicks(spark, input_dir)
    features = load_or_compute(
        clicks, feature_sets.DISTINCT_AND_RUNNING_COUNTS, f"{output_path}/feature_store"
    )
    report = {"reused": features.reused, "computed": features.computed}
    storage.write_json(spark, report, f"{output_path}/report")
    return features.table


def stage_second_level(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the main features from validation and test clicks only, for second-level models.

    Writes them to ``features/``, partitioned by split, and reads them back with nulls filled as -1.
    """
    features_df = feature_sets.MAIN.build(read_clicks(spark, input_dir, SCORED_SPLITS))
    features_path = f"{storage.output_folder(spark, output_dir)}/features"
    return storage.write_table(features_df, features_path, "split").fillna(MISSING)


def label_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label-encode the categorical columns with dense codes that are consistent across splits."""
    encoded_df = with_dense_codes(read_clicks(spark, input_dir), CATEGORY_COLUMNS)
    return encoded_df.select(
        *CLICK_KEY, *[f"{column}_code" for column in CATEGORY_COLUMNS]
    )


def holdout_min_max(spark: SparkSession, input_dir: str) -> DataFrame:
    """Min-max scale five features in the fit, holdout and test folds using fit-fold ranges."""
    feature_names = [spec.name for spec in APP_USAGE_SPECS]
    clicks = with_fold(read_clicks(spark, input_dir, SCORED_SPLITS))
    features_df = add_features(clicks, APP_USAGE_SPECS).select(
        "fold", "click_id", *feature_names
    )
    filled_df = storage.stage(features_df.fillna(MISSING))
    return scale_to_ranges(
        filled_df, fit_ranges(filled_df.filter(col("fold") == "fit"), feature_names)
    )
