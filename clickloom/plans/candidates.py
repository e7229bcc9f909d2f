"""Jobs that build families of candidate features for feature selection."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import storage
from clickloom.functions.constants import unpivot_columns
from clickloom.functions.keys import hash_bucket
from clickloom.operators.approximate import approx_distinct_spec
from clickloom.operators.features import add_features, add_numbered_features
from clickloom.operators.ranking import with_lag
from clickloom.operators.specs import (
    FeatureSpec,
    after,
    cumcount,
    count,
    custom,
    freq,
    mean,
    next_gap,
    prev_gap,
    skew,
    count_distinct,
    var,
)
from clickloom.plans.feature_sets import NEXT_CLICK, NEXT_CLICK_HORIZON
from clickloom.sources.catalogues import read_feature_specs
from clickloom.sources.tables import (
    CLICK_FIELDS,
    CLICK_KEY,
    FILE_ORDER,
    LABEL,
    LABELLED_SPLITS,
    VISITOR_KEY,
    read_clicks,
)

HASH_BUCKETS = 2**26

DISTINCT_COUNTS = (
    count_distinct("channel", "ip"),
    count_distinct("app", "ip"),
    count_distinct("device", "ip"),
    count_distinct("hour", "ip"),
    count_distinct("channel", "app"),
    count_distinct("os", "app"),
    count_distinct("device", "app"),
    count_distinct("device", "os"),
    count_distinct("hour", "ip", "day"),
    count_distinct("hour", "app", "day"),
    count_distinct("hour", "device", "day"),
    count_distinct("os", "ip", "app"),
    count_distinct("channel", "ip", "app"),
    count_distinct("device", "ip", "app"),
    count_distinct("channel", "app", "os"),
    count_distinct("device", "app", "os"),
    count_distinct("channel", "os", "device"),
    count_distinct("hour", "os", "day"),
    count_distinct("hour", "channel", "day"),
    count_distinct("app", "ip", "device", "os"),
)

GROUP_MOMENTS = (
    count("channel", "app"),
    count("app", "channel"),
    count("channel", "ip", "app"),
    count("channel", "ip", "app", "os"),
    count("channel", "ip", "day", "hour"),
    count("hour", "ip", "app", "channel"),
    count("hour", "ip", "app", "day"),
    var("channel", "ip", "day", "hour"),
    var("channel", "ip", "app"),
    var("channel", "ip", "app", "os"),
    var("hour", "ip", "app", "os"),
    var("day", "ip", "app", "channel"),
    var("hour", "ip", "app", "channel"),
    var("hour", "ip", "day", "channel"),
    mean("channel", "ip", "day", "hour"),
    mean("channel", "ip", "app"),
    mean("channel", "ip", "app", "os"),
    mean("hour", "ip", "app", "os"),
    mean("day", "ip", "app", "channel"),
    mean("hour", "ip", "app", "channel"),
)

RUNNING_COUNTS = (
    cumcount("ip", "app"),
    cumcount("ip", "os"),
    cumcount("ip", "device"),
    cumcount("ip", "channel"),
    cumcount("ip", "app", "os"),
    cumcount("ip", "app", "device"),
    cumcount("ip", "os", "device"),
    cumcount("ip", "device", "os", "app", "channel"),
    after("ip", "app"),
    after("ip", "os"),
    after("ip", "device"),
    after("ip", "channel"),
    after("ip", "app", "os"),
    after("ip", "app", "device"),
    after("ip", "app", "channel"),
    after("ip", "device", "os", "app"),
    after("ip", "device", "os", "app", "channel"),
)

_GAP_KEYS = (
    ("ip",),
    ("app",),
    ("device",),
    ("channel",),
    ("os",),
    ("ip", "app"),
    ("ip", "channel"),
    ("ip", "os"),
    ("ip", "os", "device"),
)
CLICK_GAPS = tuple(gap(*keys) for gap in (next_gap, prev_gap) for keys in _GAP_KEYS)

FREQUENCIES = (
    freq("ip"),
    freq("app"),
    freq("device"),
    freq("os"),
    freq("channel"),
    freq("hour"),
    freq("app", "channel"),
    freq("app", "os"),
    freq("app", "device"),
    freq("channel", "os"),
    freq("channel", "device"),
    freq("os", "device"),
    freq("app", "hour"),
    freq("channel", "hour"),
    freq("os", "hour"),
)

SKEWS = (skew("hour", "ip", "app"), skew("channel", "ip"), skew("hour", "device"))

ESTIMATED_DISTINCT_COUNTS = (
    approx_distinct_spec("channel", "ip"),
    approx_distinct_spec("app", "ip"),
    approx_distinct_spec("device", "ip"),
    approx_distinct_spec("ip", "app"),
    approx_distinct_spec("ip", "channel"),
)


def candidate_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute 20 exact distinct counts over keys ranging from high to low cardinality."""
    return _build_labelled_features(spark, input_dir, DISTINCT_COUNTS)


def candidate_group_moments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute 20 per-group counts, variances and means of the channel, app and time columns."""
    return _build_labelled_features(spark, input_dir, GROUP_MOMENTS)


def candidate_running_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the preceding and following clicks that share each click's IP and categorical keys."""
    return _build_labelled_features(spark, input_dir, RUNNING_COUNTS)


def candidate_click_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute next- and previous-click gaps in seconds for nine key sets (four low-cardinality)."""
    return _build_labelled_features(spark, input_dir, CLICK_GAPS)


def frequency_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the relative frequency of each click's key for 15 key sets."""
    return _build_labelled_features(spark, input_dir, FREQUENCIES)


def group_skew(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the skewness of hour or channel within each training click's group."""
    return _build_train_features(spark, input_dir, SKEWS)


def approx_distinct_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct counts for each training click, using a few kilobytes per group."""
    return _build_train_features(spark, input_dir, ESTIMATED_DISTINCT_COUNTS)


def active_seconds() -> Column:
    """Return the seconds between a group's first and last click."""
    return F.max("epoch_seconds") - F.min("epoch_seconds")


def custom_aggregate_feature(
    spark: SparkSession,
    input_dir: str,
    *,
    aggregate: Callable[[], Column] = active_seconds,
    name: str = "active_seconds_by_ip_app",
    keys: Sequence[str] = ("ip", "app"),
) -> DataFrame:
    """Compute a custom aggregate of each click's group; by default, active time per IP and app."""
    return _build_labelled_features(spark, input_dir, [custom(name, aggregate, *keys)])


def with_next_click_shift(clicks: DataFrame) -> DataFrame:
    """Add ``next_click_shift``: the existing ``next_click`` column lagged one row in file order."""
    return with_lag(
        storage.stage(clicks), NEXT_CLICK.name, FILE_ORDER, "next_click_shift"
    )


def next_click_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each click's next-click gap and its one-row lag across the whole log."""
    gaps = add_features(read_clicks(spark, input_dir, LABELLED_SPLITS), [NEXT_CLICK])
    lagged = with_next_click_shift(gaps.select("split", *FILE_ORDER, NEXT_CLICK.name))
    return lagged.drop("split_rank")


def next_click_hashed(
    spark: SparkSession, input_dir: str, *, buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Compute next-click gaps per visitor hash bucket to match a scorer with a fixed-size table."""
    clicks = read_clicks(spark, input_dir, LABELLED_SPLITS)
    hashed = clicks.withColumn("bucket", hash_bucket(VISITOR_KEY, buckets))
    spec = next_gap("bucket", horizon=NEXT_CLICK_HORIZON).named("next_click")
    return add_features(hashed, [spec], entity="bucket").select(
        *CLICK_KEY, "bucket", spec.name
    )


def apply_feature_specs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all features in the ``feature_specs`` table as (feature, value) rows per click.

    Also writes a wide table with one column per feature to ``features/``, and the feature column
    names to ``predictors/``. In those outputs, case-insensitive name collisions are resolved by
    appending underscores.
    """
    output_path = storage.output_folder(spark, output_dir)
    specs = read_feature_specs(spark, input_dir)
    names = [spec.name for spec in specs]
    base_columns = [*CLICK_KEY, *CLICK_FIELDS, LABEL]
    enriched, columns = add_numbered_features(
        read_clicks(spark, input_dir, LABELLED_SPLITS), specs
    )

    predictors = _make_unique_names(names, base_columns)
    wide = enriched.select(*base_columns, *columns).toDF(*base_columns, *predictors)
    stored = storage.write_table(wide, f"{output_path}/features").toDF(
        *base_columns, *columns
    )
    storage.write_json(spark, {"predictors": predictors}, f"{output_path}/predictors")
    return stored.select(
        *CLICK_KEY, unpivot_columns(names, columns).alias("feature", "value")
    )


def _build_labelled_features(
    spark: SparkSession, input_dir: str, specs: Sequence[FeatureSpec]
) -> DataFrame:
    return add_features(
        read_clicks(spark, input_dir, LABELLED_SPLITS), specs, keep=CLICK_KEY
    )


def _build_train_features(
    spark: SparkSession, input_dir: str, specs: Sequence[FeatureSpec]
) -> DataFrame:
    enriched = add_features(read_clicks(spark, input_dir, ["train"]), specs)
    return enriched.select("click_id", *[spec.name for spec in specs])


def _make_unique_names(names: Sequence[str], taken: Sequence[str]) -> list[str]:
    used_names = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        while not name or name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names
