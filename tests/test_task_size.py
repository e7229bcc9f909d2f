"""Rows per task stay within budget, even when the session has few shuffle partitions."""

import re
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from clickloom import storage
from clickloom.models.second_level import SecondLevelInputs
from clickloom.operators.feature_set import FeatureSet
from clickloom.operators.features import add_features
from clickloom.operators.incremental import ClickHistory
from clickloom.operators.lookups import BROADCAST_VALUES_SETTING
from clickloom.operators.slices import SLICE_ROWS_SETTING, repartition_if_large
from clickloom.operators.specs import OPS, FeatureSpec
from clickloom.plans import training
from clickloom.sources.feature_store import load_or_compute
from clickloom.sources.tables import CODES
from tests.support import assert_same_rows, physical_plan
from tests.test_balance import SKEW_TEST_OPERATORS


@pytest.mark.parametrize("operator", ["features", "rank", "dense rank", "previous"])
def test_large_table_uses_more_tasks_without_changing_results(spark, operator):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.clickloom.taskBytes", "64000")
    session.conf.set(SLICE_ROWS_SETTING, "125")
    columns = (
        "id AS click_id",
        "if(id % 3 = 0, 0, id) AS ip",
        "if(id % 3 = 0, 0, id % 997) AS t",
    )
    bounded_df, baseline_df = (
        SKEW_TEST_OPERATORS[operator](s.range(12_000).selectExpr(*columns))
        for s in (session, spark)
    )
    result = bounded_df.withColumn("task", spark_partition_id()).toArrow()
    assert result["task"].to_pandas().value_counts().max() < 3000
    assert_same_rows(result.drop_columns("task"), baseline_df.toArrow())


def test_large_table_features_avoid_sort_per_key_set(spark):
    specs = [
        FeatureSpec("", op, keys, "os").self_named()
        for op in sorted(OPS - {"custom"})
        for keys in (["ip"], ["ip", "app"], ["ip", "os"])
    ]
    specs += [
        FeatureSpec(op, op, [key]) for op, key in (("next", "app"), ("after", "os"))
    ]

    def build_features(session):
        df = session.range(4000, numPartitions=2).selectExpr(
            "id",
            "string(id) AS note",
            "nullif(if(id % 3 = 0, 0, pmod(hash(id), 700)), 5) AS ip",
            "nullif(pmod(hash(id, 1), 4), 0) AS app",
            "nullif(pmod(hash(id, 2), 5), 1) AS os",
            "pmod(hash(id, 3), 900) AS t",
        )
        return add_features(df, specs, order=["t", "id"], time="t")

    expected = build_features(spark).toArrow()
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.clickloom.taskBytes", "400000")
    unsliced_df = build_features(session)
    assert "Sort" not in physical_plan(unsliced_df)
    assert_same_rows(unsliced_df.toArrow(), expected)
    session.conf.set(SLICE_ROWS_SETTING, "200")
    assert_same_rows(build_features(session).toArrow(), expected)


@pytest.fixture(scope="module")
def tight(spark):
    """Return a session with two shuffle partitions that treats a few thousand rows as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.clickloom.taskBytes", "32000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SLICE_ROWS_SETTING, "125")
    return session


def test_unused_columns_are_pruned(tight):
    df = tight.range(4000).selectExpr(
        "id", "id % 100 AS ip", "int(raise_error('read')) AS idle"
    )
    spec = FeatureSpec("earlier", "before", ["ip"])
    result = add_features(df, [spec], order=["id"], time="id", keep=["id"])
    assert dict(result.collect()) == {row_id: row_id // 100 for row_id in range(4000)}


def test_partition_count_rounds_up_to_multiple_of_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_if_large(spark.range(100), cores + 1, "id").rdd.getNumPartitions()
        == 2 * cores
    )


def get_min_shuffle_partitions(df, column):
    """Return the minimum explicit partition count of shuffles keyed first on `column`, or 0."""
    shuffle_pattern = rf"hashpartitioning\({column}#.*?(\d+)\), REPARTITION_BY_NUM"
    return min(map(int, re.findall(shuffle_pattern, physical_plan(df))), default=0)


def test_summary_partition_count_scales_with_group_size(tight):
    def build_features(num_rows):
        df = tight.range(num_rows).selectExpr(
            "id", "id DIV 100000 AS ip", "id % 50 AS app"
        )
        specs = [FeatureSpec("earlier", "before", ["ip", "app"])]
        specs += [FeatureSpec("apps", "uniq", ["ip"], "app")]
        return add_features(df, specs, order=["id"], time="id")

    small_df = build_features(4000)
    large_df = build_features(16_000)
    for key in ("_slice", "_key_set"):
        assert get_min_shuffle_partitions(large_df, key) >= max(
            get_min_shuffle_partitions(small_df, key), 24
        )


def make_scored_clicks(session):
    """Return 6,000 clicks across two splits, along with their scores from two models."""
    clicks_df = session.range(6000).selectExpr(
        "if(id < 3000, 'valid', 'test') AS split",
        "int(id >= 3000) AS split_rank",
        "id + 1 AS click_id",
        "id % 700 AS ip",
        "id DIV 2 AS epoch_seconds",
        "int(id % 2) AS is_attributed",
    )
    pairs_df = clicks_df.selectExpr(
        "split", "click_id", "explode(array('a', 'b')) AS model"
    )
    return clicks_df, pairs_df.selectExpr(
        "*", "pmod(hash(click_id, model), 999) / 999 AS score"
    )


def test_features_are_joined_to_ranks_in_bounded_tasks(spark, tight):
    inputs = SecondLevelInputs(
        FeatureSet((), (FeatureSpec("n", "rows", ["ip"]),), ()), ["a", "b"]
    )
    result = (
        inputs.build(*make_scored_clicks(tight))
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert result["task"].to_pandas().value_counts().max() < 1000
    assert_same_rows(
        result.drop_columns("task"), inputs.build(*make_scored_clicks(spark)).toArrow()
    )


def test_time_gaps_in_large_group_do_not_stage_rows(tight, monkeypatch):
    monkeypatch.setattr(storage, "stage", Mock(wraps=storage.stage))
    df = tight.range(2000).selectExpr("id", "id % 2 AS app")
    spec = FeatureSpec("gap", "next", ["app"])
    result = add_features(df, [spec], order=["id"], time="id", keep=["id"])
    assert dict(result.collect()) == dict.fromkeys(range(1998), 2) | {
        1998: None,
        1999: None,
    }
    storage.stage.assert_not_called()


@pytest.mark.parametrize("kind", ["int", "string"])
def test_task_size_accounts_for_sort_per_key_set(spark, tight, kind):
    specs = [
        FeatureSpec(f"earlier_{n}", "before", ["ip", f"key_{n}"]) for n in range(2, 14)
    ]

    def build_features(session):
        key_exprs = [f"{kind}(id % {n}) AS key_{n}" for n in range(2, 14)]
        df = session.range(270).selectExpr("id", "id % 45 AS ip", *key_exprs)
        return add_features(df, specs, order=["id"], time="id")

    result = build_features(tight)
    if kind == "int":
        assert "Sort" not in physical_plan(result)
    else:
        assert get_min_shuffle_partitions(result, "ip") >= 6
    assert_same_rows(result.toArrow(), build_features(spark).toArrow())


def test_stored_features_are_joined_in_bounded_tasks(tight, tmp_path):
    clicks_df = make_scored_clicks(tight)[0].withColumns(
        dict.fromkeys([*CODES, "click_time"], lit(0))
    )
    specs = [FeatureSpec(op, op, ["ip"]) for op in ("before", "rows")]
    expected = load_or_compute(clicks_df, specs, str(tmp_path)).table.toArrow()
    stored = load_or_compute(clicks_df, specs, str(tmp_path))
    result = stored.table.withColumn("task", spark_partition_id()).toArrow()
    assert stored.reused == ["before", "rows"]
    assert result["task"].to_pandas().value_counts().max() < 1000
    assert_same_rows(result.drop_columns("task"), expected)


def test_high_cardinality_aggregates_are_joined_in_bounded_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.clickloom.taskBytes", "32000")
    session.conf.set(BROADCAST_VALUES_SETTING, "100")
    df = session.range(6000).selectExpr("id", "nullif(id % 2000, 0) AS app")
    counts_df = add_features(
        df, [FeatureSpec("n", "rows", ["app"])], order=["id"], time="id"
    )
    result = counts_df.withColumn("task", spark_partition_id()).toArrow().sort_by("id")
    assert result["task"].to_pandas().value_counts().max() < 1000
    assert result["n"].to_pylist() == [
        3 if row_id % 2000 else None for row_id in range(6000)
    ]


def test_ips_per_group_are_deduplicated_in_bounded_tasks(tight, monkeypatch):
    monkeypatch.setattr(storage, "stage", Mock(wraps=storage.stage))
    df = tight.range(12_000).selectExpr(
        "id", "id % 2 AS app", "nullif(id % 4000, 1) AS ip"
    )
    spec = FeatureSpec("reach", "uniq", ["app"], "ip")
    result = add_features(df, [spec], order=["id"], time="id", keep=["app"])
    assert set(result.collect()) == {(0, 2000), (1, 1999)}
    distinct_counts_df = storage.stage.call_args.args[0]
    assert get_min_shuffle_partitions(distinct_counts_df, "ip") >= 16
    assert physical_plan(distinct_counts_df).count("Exchange hashpartitioning") == 2


def test_large_batch_updates_click_history_in_bounded_tasks(
    tight, tmp_path, monkeypatch
):
    monkeypatch.setattr(ClickHistory, "SPECS", ClickHistory.SPECS[::2])
    monkeypatch.setattr(storage, "stage", Mock(wraps=storage.stage))
    clicks_df = tight.range(3100, numPartitions=2).selectExpr(
        "id AS click_id",
        "nullif(if(id % 3 = 0, 0, id % 700), 205) AS ip",
        "int(id % 2) AS channel",
        "bigint(pmod(hash(id), 900)) AS epoch_seconds",
    )
    history = ClickHistory(tight, str(tmp_path))
    history.add("large", clicks_df.where("click_id < 3000"))
    staged_dfs = [call.args[0] for call in storage.stage.call_args_list]
    assert (
        min(
            get_min_shuffle_partitions(df, "ip")
            for df in staged_dfs
            if "last_id" in df.columns
        )
        >= 6
    )
    history.add("small", clicks_df.where("click_id >= 3000"))
    result = history.read()
    expected = add_features(clicks_df, history.SPECS, order=["click_id"])
    assert_same_rows(result.toArrow(), expected.select(*result.columns).toArrow())


def test_scaled_training_features_are_staged_in_bounded_tasks(
    spark, tight, monkeypatch
):
    specs = (FeatureSpec("n", "rows", ["ip"]), FeatureSpec("gap", "next", ["ip"]))
    feature_set = FeatureSet((), specs, (), mean_imputed=("gap",), max_scaled=("n",))
    expected = feature_set.build(make_scored_clicks(spark)[0]).toArrow()

    monkeypatch.setattr(storage, "stage", Mock(wraps=storage.stage))
    monkeypatch.setattr(
        training, "read_clicks", lambda session, _: make_scored_clicks(session)[0]
    )
    features_df = training._build_feature_table(
        tight, "", replace(training.NEURAL_DENSE, features=feature_set)
    )
    assert (
        min(
            get_min_shuffle_partitions(call.args[0], "ip")
            for call in storage.stage.call_args_list
        )
        >= 16
    )
    assert_same_rows(features_df.toArrow(), expected)
