"""Test feature specs against hand-computed values and check their physical plans."""

import re
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    isnotnull,
    lag,
    lead,
    row_number,
    size,
    when,
)

from clickloom.operators import specs
from clickloom.operators.feature_set import FeatureSet
from clickloom.operators.features import add_features
from clickloom.operators.scaling import fit_ranges, impute_and_scale, scale_to_ranges
from clickloom.plans import candidates, feature_sets, features
from clickloom.sources.tables import (
    LABELLED_SPLITS,
    SCHEMAS,
    TIME_ORDER,
    VISITOR_KEY,
    with_split,
    read_clicks,
    with_time_fields,
)
from tests import made_up
from tests.support import (
    assert_same_rows,
    to_indexed_pandas,
    run_reference_sql,
    physical_plan,
)

# Clicks 0 and 1 are duplicates, 3 is the only row in its group, and 4 and 5 are 25 hours apart.
CLICK_ROWS = [
    (0, 1, 3, 1, 1, 10, datetime(2024, 1, 1, 4)),
    (1, 1, 3, 1, 1, 10, datetime(2024, 1, 1, 4)),
    (2, 2, 3, 1, 1, 10, datetime(2024, 1, 1, 4, 30)),
    (3, 1, 9, 1, 1, 30, datetime(2024, 1, 1, 5, 59, 59)),
    (4, 1, 3, 1, 1, 20, datetime(2024, 1, 1, 6)),
    (5, 1, 3, 1, 1, None, datetime(2024, 1, 2, 7)),
    (6, 2, 3, 1, 1, 10, datetime(2024, 1, 2, 8)),
    (7, None, 3, 1, 1, 10, datetime(2024, 1, 2, 8)),
]
KEYS = ("ip", "app")
JANUARY_3_EPOCH_SECONDS = 1_704_240_000

EXPECTED_FEATURE_VALUES = [
    (specs.row_count(*KEYS), [4, 4, 2, 1, 4, 4, 2]),
    (specs.freq(*KEYS), [0.5, 0.5, 0.25, 0.125, 0.5, 0.5, 0.25]),
    (specs.count("channel", *KEYS), [3, 3, 2, 1, 3, 3, 2]),
    (specs.count_distinct("channel", *KEYS), [2, 2, 1, 1, 2, 2, 1]),
    (specs.mean("hour", *KEYS), [5.25, 5.25, 6, 5, 5.25, 5.25, 6]),
    (specs.var("hour", *KEYS), [2.25, 2.25, 8, None, 2.25, 2.25, 8]),
    (specs.cumcount(*KEYS), [0, 1, 0, 0, 2, 3, 1]),
    (specs.after(*KEYS), [3, 2, 1, 0, 1, 0, 0]),
    (specs.next_gap(*KEYS), [0, 7200, 99000, None, 90000, None, None]),
    (specs.next_gap(*KEYS, wrap_days=True), [0, 7200, 12600, None, 3600, None, None]),
    (
        specs.next_gap(*KEYS, horizon=JANUARY_3_EPOCH_SECONDS),
        [0, 7200, 99000, 151201, 90000, 61200, 57600],
    ),
    (specs.prev_gap(*KEYS), [None, 0, None, None, 7200, 90000, 99000]),
    (
        specs.custom("span", lambda: F.max("hour") - F.min("hour"), *KEYS),
        [3, 3, 4, 0, 3, 3, 4],
    ),
]


@pytest.mark.parametrize("entity", ["ip", "no such key"])
def test_window_and_join_features_match_expected_values(spark, entity):
    clicks = spark.createDataFrame(CLICK_ROWS, SCHEMAS["test_clicks"])
    feature_specs = [
        spec.named(f"f{i}") for i, (spec, _) in enumerate(EXPECTED_FEATURE_VALUES)
    ]
    enriched = add_features(
        with_time_fields(with_split(clicks, "test")), feature_specs, entity=entity
    )
    rows = enriched.orderBy("click_id").collect()
    for spec, (_, expected) in zip(feature_specs, EXPECTED_FEATURE_VALUES):
        assert [row[spec.name] for row in rows] == pytest.approx(
            [*expected, None]
        ), spec
    assert [row.wday for row in rows] == [0, 0, 0, 0, 0, 1, 1, 1]
    assert [row.band for row in rows] == [1, 1, 1, 1, 2, 3, 3, 3]


@pytest.mark.parametrize("entity", ["key", "no such key"])
def test_skewness_of_skewed_constant_symmetric_and_small_groups(spark, entity):
    groups = {"a": [1, 2, 2, 9, 4], "b": [3, 3, 3], "c": [1, 2, 3, None], "d": [1, 2]}
    pairs = [(key, x) for key, values in groups.items() for x in values]
    df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], ["t", "key", "x"]
    )
    enriched = add_features(
        df, [specs.skew("x", "key")], order=["t"], time="t", entity=entity
    )
    actual = {row.key: row.skew_x_by_key for row in enriched.collect()}
    assert actual == {"a": pytest.approx(1.660797), "b": 0, "c": 0, "d": None}


def test_sliced_features_match_unsliced_windows_with_skewed_key(spark):
    events = spark.range(80_000).selectExpr(
        "id",
        "if(id % 8 = 0, id % 100, 7) AS ip",
        "nullif(pmod(hash(id), 50), 0) AS app",
        "pmod(hash(id, 1), 1000) AS t",
    )
    feature_specs = [
        specs.row_count("ip"),
        specs.count_distinct("app", "ip"),
        specs.after("ip"),
        specs.next_gap("ip"),
        specs.prev_gap("ip", "app"),
    ]
    # Time is not monotonic in id order, so a slice's first timestamp is not its minimum.
    enriched = add_features(events, feature_specs, order=["id"], time="t")
    assert "_summary" in physical_plan(enriched)

    ip_window = Window.partitionBy("ip")
    prev_time = lag("t").over(Window.partitionBy("ip", "app").orderBy("id"))
    expected = events.select(
        "*",
        count("*").over(ip_window),
        size(collect_set("app").over(ip_window)),
        row_number().over(ip_window.orderBy(desc("id"))) - 1,
        lead("t").over(ip_window.orderBy("id")) - col("t"),
        when(isnotnull("app"), col("t") - prev_time),
    )
    assert sorted(map(tuple, enriched.collect())) == sorted(
        map(tuple, expected.collect())
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_random_feature_specs_match_reference_sql(cramped, odd_tables, tmp_path, seed):
    tables = odd_tables | {"feature_specs": made_up.make_random_specs(seed, 24)}
    input_dir = made_up.write_tables(tables, tmp_path)
    actual = candidates.apply_feature_specs(cramped, input_dir).toArrow()
    assert_same_rows(actual, run_reference_sql("apply_feature_specs", input_dir))


def test_features_keyed_by_ip_share_one_shuffle(spark, sample_dir):
    ip_specs = [spec for spec in feature_sets.MAIN.specs if "ip" in spec.keys]
    plan = physical_plan(add_features(read_clicks(spark, sample_dir), ip_specs))
    assert len(ip_specs) == 27
    assert plan.count("Exchange ") == 1
    assert plan.count("Sort [") <= 12


def test_main_features_avoid_python_udfs_cross_joins_and_single_partition(
    cramped, odd_dir
):
    plan = physical_plan(features.features_main(cramped, odd_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_low_cardinality_aggregates_prune_columns_and_avoid_shuffling_clicks(
    spark, sample_dir
):
    enriched = add_features(
        read_clicks(spark, sample_dir, ["train"]), [specs.row_count("device")]
    )
    plan = physical_plan(enriched.select("click_id", "rows_by_device"))
    assert "Exchange hashpartitioning" not in plan
    assert "ReadSchema: struct<click_id:bigint,device:int>" in plan


@pytest.mark.parametrize("buckets", [3, candidates.HASH_BUCKETS])
def test_hashed_next_click_computes_gap_within_bucket(cramped, odd_dir, buckets):
    key_cols = ["split", "click_id"]
    hashed = to_indexed_pandas(
        candidates.next_click_hashed(cramped, odd_dir, buckets=buckets), key_cols
    )
    clicks = to_indexed_pandas(
        read_clicks(cramped, odd_dir, LABELLED_SPLITS), key_cols
    ).join(hashed)
    has_visitor_key = clicks[list(VISITOR_KEY)].notna().all(axis=1)
    assert clicks.loc[~has_visitor_key, ["bucket", "next_click"]].isna().all(axis=None)

    clicks = clicks[has_visitor_key].sort_values(list(TIME_ORDER))
    next_time = clicks.groupby("bucket").epoch_seconds.shift(-1).fillna(3_000_000_000)
    assert clicks.bucket.between(0, buckets - 1).all()
    assert (clicks.groupby(list(VISITOR_KEY)).bucket.nunique() == 1).all()
    assert (clicks.next_click == next_time - clicks.epoch_seconds).all()


def test_scaling_neither_clips_nor_divides_by_zero(spark):
    schema = "x long, constant long, absent long"
    train_df = spark.createDataFrame([(2, 0, None), (4, 0, None)], schema)
    test_df = spark.createDataFrame([(6, 3, 1)], schema)
    assert scale_to_ranges(test_df, fit_ranges(train_df, train_df.columns)).first() == (
        2,
        3,
        None,
    )
    assert impute_and_scale(train_df, ["absent"], ["x", "constant"]).first() == (
        0.5,
        None,
        None,
    )


def test_equivalent_specs_share_a_measure():
    assert specs.freq("os", "ip").measure == specs.row_count("ip", "os").measure
    assert specs.next_gap("ip", wrap_days=True).measure == specs.next_gap("ip").measure
    assert specs.count("os", "ip").measure != specs.count("app", "ip").measure


@pytest.mark.parametrize(
    "op, keys", [("median", ["ip"]), ("rows", []), ("custom", ["ip"])]
)
def test_invalid_specs_are_rejected(op, keys):
    with pytest.raises(ValueError):
        specs.FeatureSpec("feature", op, keys)


def test_feature_sets_round_trip_through_json():
    for feature_set in (feature_sets.MAIN, feature_sets.NEURAL_DENSE):
        assert FeatureSet.from_json(feature_set.to_json()) == feature_set
