"""A feature store that lets a restarted or extended run compute only the missing features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickloom import storage
from clickloom.operators.features import add_features
from clickloom.operators.slices import repartition_by_size
from clickloom.operators.specs import FeatureSpec
from clickloom.session import parallel_map
from clickloom.sources.tables import CLICK_FIELDS, CLICK_KEY


@dataclass(frozen=True)
class StoredFeatures:
    """A feature table with one row per click, and the names of the reused and computed features."""

    table: DataFrame
    reused: list[str]
    computed: list[str]


def load_or_compute(
    clicks: DataFrame, specs: Sequence[FeatureSpec], store_path: str
) -> StoredFeatures:
    """Load cached features for these clicks from ``store_path`` and compute the rest together.

    Entries are keyed by input fingerprint and feature definition, and are valid only once fully
    written. Changed input, a changed definition or an interrupted write causes a cache miss.
    """
    spark = clicks.sparkSession
    fingerprint = storage.fingerprint(clicks.select(*CLICK_KEY, *CLICK_FIELDS))
    paths = {spec: f"{store_path}/{fingerprint}/{_entry_name(spec)}" for spec in specs}
    missing_specs = [
        spec for spec in specs if not storage.is_complete(spark, paths[spec])
    ]
    cached_specs = [spec for spec in specs if spec not in missing_specs]

    def load_feature(spec: FeatureSpec) -> DataFrame:
        return spark.read.parquet(paths[spec]).withColumnRenamed("value", spec.name)

    feature_dfs = parallel_map(spark, load_feature, cached_specs)
    if missing_specs:
        computed_df = storage.stage(add_features(clicks, missing_specs, keep=CLICK_KEY))

        def save_feature(spec: FeatureSpec) -> None:
            entry_df = computed_df.select(*CLICK_KEY, col(spec.name).alias("value"))
            storage.write_table(entry_df, paths[spec])

        parallel_map(
            spark, save_feature, {paths[spec]: spec for spec in missing_specs}.values()
        )
        feature_dfs.append(computed_df)

    return StoredFeatures(
        _merge_feature_tables(feature_dfs).select(
            *CLICK_KEY, *[spec.name for spec in specs]
        ),
        reused=[spec.name for spec in cached_specs],
        computed=[spec.name for spec in missing_specs],
    )


def _merge_feature_tables(feature_dfs: Sequence[DataFrame]) -> DataFrame:
    """Merge any number of one-row-per-click tables on the click key in a single shuffle."""
    if len(feature_dfs) == 1:
        return feature_dfs[0]
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), feature_dfs
    )
    aggregations = [
        F.max(name).alias(name) for name in unioned_df.columns if name not in CLICK_KEY
    ]
    repartitioned_df = repartition_by_size(
        unioned_df, feature_dfs[0].count(), *CLICK_KEY
    )
    return repartitioned_df.groupBy(*CLICK_KEY).agg(*aggregations)


def _entry_name(spec: FeatureSpec) -> str:
    if spec.aggregate:
        raise ValueError(
            f"{spec.name}: a custom aggregate has no definition to store it under"
        )
    measure = spec.measure
    options = ["wrap", spec.wrap_days, "horizon", spec.horizon]
    parts = [spec.op, measure.value, "by", *measure.keys, *options]
    return storage.sanitize_folder_name("-".join(map(str, parts)))
