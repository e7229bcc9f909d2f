"""Unit tests for gradient-boosted trees, early stopping and the neural network."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from clickloom import storage
from clickloom.models.early_stopping import best_round
from clickloom.models.inputs import FEATURES_COLUMN, PRIOR_CLICKS, Encoding
from clickloom.models.neural import NetworkSettings, rebalance_classes
from clickloom.models.recipes import Recipe
from clickloom.models.stopping_metrics import AUC, Metric, resolve_metric, log_loss
from clickloom.models.trees import Booster, TreeSettings
from clickloom.plans.feature_sets import NEURAL_DENSE
from clickloom.session import run_concurrently
from clickloom.sources.tables import LABEL, filter_splits, read_clicks
from tests.support import auc, to_indexed_pandas

SETTINGS = TreeSettings(rounds=18, patience=18, install_weight=5)


@pytest.fixture(scope="module")
def table(spark, learnable_dir):
    return storage.stage(NEURAL_DENSE.build(read_clicks(spark, learnable_dir)))


@pytest.fixture(scope="module")
def run(table):
    return Recipe(NEURAL_DENSE, SETTINGS).boost(table)


def scores(model, table):
    return to_indexed_pandas(model.score(filter_splits(table, "valid")))


@pytest.mark.parametrize(
    "aucs, patience, expected",
    [
        ([0.5, 0.7, 0.7, 0.6], 5, 2),
        ([0.5, 0.7, 0.6, 0.8], 2, 4),
        ([0.5, 0.7, 0.6, 0.6, 0.9], 2, 2),
        ([None, None], 1, 1),
    ],
)
def test_best_round(aucs, patience, expected):
    assert best_round(aucs, patience) == expected


def test_target_encoding_keeps_lift_for_rare_categories(spark):
    train_df = spark.range(1000).selectExpr(
        "id AS click_id", "id AS ip", f"int(id < 100) AS {LABEL}"
    )
    encoding = Encoding.fit(train_df, ["ip"], ["ip"])
    assert encoding.categories == {"ip": 1000}

    test_df = spark.createDataFrame([(7,), (999,), (2**40,), (None,)], "ip long")
    expected = [
        (10 + PRIOR_CLICKS) / (1 + PRIOR_CLICKS),
        PRIOR_CLICKS / (1 + PRIOR_CLICKS),
        1,
        1,
    ]
    assert [
        row[FEATURES_COLUMN][0] for row in encoding.assemble(test_df).collect()
    ] == pytest.approx(expected)
    encoded_train_df = encoding.encode(train_df, for_training=True).select(
        *encoding.inputs
    )
    assert encoded_train_df.distinct().collect() == [(1.0,)]


def test_feature_vector_keeps_exact_gap_and_adds_horizon_indicator(spark):
    gaps = spark.createDataFrame(
        [(1_290_000_001,), (86_401,), (None,)], "next_click long"
    )
    vectors = (
        Encoding(["next_click"], horizon_gaps=["next_click"]).assemble(gaps).collect()
    )
    assert [list(row[FEATURES_COLUMN]) for row in vectors] == [
        [1_290_000_001, 1],
        [86_401, 0],
        [-1, 0],
    ]


def test_validation_curves_match_truncated_model_metrics(run, table):
    losses = run.measure(filter_splits(table, "valid"), log_loss(200))
    for rounds in (1, 5, 18):
        predictions = scores(run.after(rounds), table)
        assert run.curve[rounds - 1] == pytest.approx(
            auc(predictions[LABEL], predictions.score), abs=1e-12
        )
        true_class_prob = np.where(
            predictions[LABEL], predictions.score, 1 - predictions.score
        )
        expected_loss = np.average(
            -np.log(true_class_prob), weights=np.where(predictions[LABEL], 200, 1)
        )
        assert losses[rounds - 1] == pytest.approx(expected_loss)
    assert run.measure(table.where(col(LABEL) == 1), AUC) == [None] * 18


def test_custom_metric_changes_stopping_round_without_altered_or_extra_trees(
    run, table, monkeypatch
):
    grow_calls, original_grow = [], Booster.grow
    monkeypatch.setattr(
        Booster, "grow", lambda *args: grow_calls.append(1) or original_grow(*args)
    )
    minimised_auc = Metric("contrary", AUC.measure, higher_is_better=False)
    stopped_run = Recipe(NEURAL_DENSE, replace(SETTINGS, patience=2)).boost(
        table, minimised_auc
    )

    assert (
        stopped_run.best_round
        == best_round([-value for value in run.curve], 2)
        != run.best_round
    )
    assert stopped_run.curve == pytest.approx(
        run.curve[: stopped_run.best_round + 2], abs=1e-12
    )
    assert (stopped_run.best.rounds, len(grow_calls)) == (
        stopped_run.best_round,
        stopped_run.best_round + 2,
    )
    assert "valid_contrary" in stopped_run.report()
    with pytest.raises(ValueError, match="unknown metric"):
        resolve_metric("accuracy", 1)


@pytest.mark.parametrize(
    "settings",
    [
        TreeSettings(rounds=3),
        TreeSettings(rounds=1, patience=1),
        NetworkSettings(passes=3),
    ],
)
def test_validation_labels_partitioning_and_parallelism_do_not_affect_scores(
    spark, table, settings, monkeypatch
):
    replicated_df = table.withColumn("copy", explode(sequence(lit(0), lit(10))))
    large_df = replicated_df.withColumn("click_id", expr("click_id * 11 + copy"))
    flipped_label = when(col("split") == "valid", 1 - col(LABEL)).otherwise(col(LABEL))
    model_spec = Recipe(NEURAL_DENSE, settings)
    baseline = model_spec.fit(large_df).learner
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    perturbed = model_spec.fit(
        large_df.withColumn(LABEL, flipped_label).repartition(5, "app")
    ).learner
    predictions = run_concurrently(
        spark, lambda: scores(baseline, table), lambda: scores(perturbed, table)
    )
    np.testing.assert_allclose(
        predictions[0].score, predictions[1].score, rtol=0, atol=1e-10
    )


@pytest.mark.parametrize("max_examples", [8_000, 10**6])
def test_rebalance_classes_resamples_by_class_weight(table, max_examples):
    train_df = filter_splits(table, "train")
    resampled_df = rebalance_classes(
        train_df, NetworkSettings(max_examples=max_examples)
    )
    input_counts, output_counts = (
        dict(df.groupBy(LABEL).count().collect()) for df in (train_df, resampled_df)
    )
    assert (output_counts[1] / input_counts[1]) / (
        output_counts[0] / input_counts[0]
    ) == pytest.approx(99, rel=0.1)
    weighted_total = 99 * input_counts[1] + input_counts[0]
    assert sum(output_counts.values()) == pytest.approx(
        min(max_examples, weighted_total), rel=0.02
    )
