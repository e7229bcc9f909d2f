"""Test that histogram-based trees match exact greedy trees and take one pass per level."""

import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark.cloudpickle import Pickler
from pyspark.sql.functions import lit

from clickloom.models import binning
from clickloom.models.early_stopping import boost_with_early_stopping
from clickloom.models.inputs import Encoding
from clickloom.models.stopping_metrics import AUC, log_loss
from clickloom.models.trees import BoostedTrees, Booster, TreeSettings
from clickloom.sources.tables import LABEL
from tests.support import auc, to_indexed_pandas

ENCODING = Encoding(["a", "b", "c"])
NO_SAMPLING_SETTINGS = TreeSettings(
    rounds=4, install_weight=5, row_sample=1, column_sample=1
)


@pytest.fixture(scope="module")
def clicks(spark):
    feature_exprs = [
        f"pmod(hash(id, '{name}'), 20) AS {name}" for name in ENCODING.predictors
    ]
    df = spark.range(3000, numPartitions=3).selectExpr("id AS click_id", *feature_exprs)
    return df.selectExpr(
        "*", f"int(pmod(hash(click_id, 7), 500) < a * b + 3 * c) AS {LABEL}"
    )


def count_spark_jobs(spark, func):
    """Call ``func`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    func()
    sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def predict_exact_greedy_tree(features, residuals, weights, depth):
    """Fit a greedy tree by exhaustive split search and return each row's leaf value."""

    def node_score(mask):
        return residuals[mask].sum() ** 2 / weights[mask].sum()

    split_masks = [
        column <= value for column in features.T for value in np.unique(column)
    ]
    split_masks = [mask for mask in split_masks if 100 <= mask.sum() <= len(mask) - 100]
    predictions = np.full(len(weights), residuals.sum() / weights.sum())
    if depth and split_masks:
        left_mask = max(
            split_masks, key=lambda mask: node_score(mask) + node_score(~mask)
        )
        for mask in (left_mask, ~left_mask):
            predictions[mask] = predict_exact_greedy_tree(
                features[mask], residuals[mask], weights[mask], depth - 1
            )
    return predictions


@pytest.mark.parametrize("newton", [False, True])
def test_scores_match_exact_greedy_reference(spark, clicks, newton, monkeypatch):
    monkeypatch.setattr(binning, "MIN_PARTITION_ROWS", 1000)
    monkeypatch.setattr(binning, "MAX_PENDING_SPLITS", 8 if newton else 1)
    monkeypatch.setattr(binning, "STORES_PER_CHECKPOINT", 2)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    if newton:
        settings = replace(NO_SAMPLING_SETTINGS, patience=4)
        model = boost_with_early_stopping(clicks, clicks, ENCODING, settings).after(4)
    else:
        model = BoostedTrees.fit(clicks, ENCODING, NO_SAMPLING_SETTINGS)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids

    scored = to_indexed_pandas(model.score(clicks))
    features = scored[ENCODING.predictors].to_numpy()
    labels = scored[LABEL].to_numpy()
    margin = np.zeros(len(scored))
    weights = np.where(labels, 5.0, 1.0)
    for step_size in [0.2] * 4 if newton else [4, 1.6, 1.6, 1.6]:
        residuals = labels - 1 / (1 + np.exp(-margin))
        hessian = abs(residuals) * np.maximum(1 - abs(residuals), 0.25) if newton else 1
        margin += step_size * predict_exact_greedy_tree(
            features, weights * residuals, weights * hessian, 3
        )
    np.testing.assert_allclose(
        scored.score, 1 / (1 + np.exp(-margin)), rtol=0, atol=1e-7
    )


def test_each_additional_tree_runs_at_most_one_job_per_level(spark, clicks):
    def count_training_jobs(rounds):
        settings = TreeSettings(rounds=rounds, patience=rounds)
        return count_spark_jobs(
            spark, lambda: boost_with_early_stopping(clicks, clicks, ENCODING, settings)
        )

    assert count_training_jobs(6) - count_training_jobs(1) <= 5 * 3


def test_fit_each_shares_jobs_and_matches_individual_fit(spark, clicks):
    settings = TreeSettings(rounds=2)
    encodings = [ENCODING.only(["b", "c"]), ENCODING]
    models = []

    def fit_both():
        models.extend(BoostedTrees.fit_each(clicks, ENCODING, encodings, settings))

    single_fit_jobs = count_spark_jobs(
        spark, lambda: BoostedTrees.fit(clicks, ENCODING, settings)
    )
    assert count_spark_jobs(spark, fit_both) == single_fit_jobs
    assert models[0].trees == BoostedTrees.fit(clicks, encodings[0], settings).trees


def test_per_round_auc_is_exact_across_partitions(clicks, monkeypatch):
    monkeypatch.setattr(binning, "MIN_PARTITION_ROWS", 1000)
    monkeypatch.setattr(binning, "MAX_PARTITION_ROWS", 400)
    monkeypatch.setattr(binning, "MERGED_AT_ONCE", 2)
    run = boost_with_early_stopping(
        clicks, clicks, ENCODING, TreeSettings(rounds=2, patience=2)
    )
    scored = [to_indexed_pandas(run.after(rounds).score(clicks)) for rounds in (1, 2)]
    assert run.curve == pytest.approx(
        [auc(pdf[LABEL], pdf.score) for pdf in scored], abs=1e-12
    )
    monkeypatch.setattr(binning, "MAX_PAIRED_PARTITIONS", 0)
    assert run.measure(clicks, AUC) == pytest.approx(run.curve, abs=1e-12)


def test_log_loss_for_all_rounds_runs_in_one_job(spark, clicks):
    settings = TreeSettings(rounds=3, patience=3)
    loss = log_loss(200)
    run = boost_with_early_stopping(clicks, clicks, ENCODING, settings, loss)
    with binning.BinnedClicks(clicks, run.bins) as binned:
        assert count_spark_jobs(spark, lambda: binned.measure(run.trees, loss)) == 1
    assert run.curve == pytest.approx(
        run.measure(clicks, replace(loss, sums=None)), abs=1e-12
    )


def test_models_share_histograms_while_trees_are_identical(clicks, monkeypatch):
    df = clicks.withColumn("idle", lit(0))
    shared_encoding = Encoding(["a", "b", "idle"])
    encodings = [
        shared_encoding.only(names) for names in (["b"], ["b", "idle"], ["b", "a"])
    ]
    settings = TreeSettings(rounds=2)
    histogram_counts = []
    original_total = binning.BinnedClicks.total

    def spy_total(*args):
        histogram_counts.append(len(sums := original_total(*args)))
        return sums

    monkeypatch.setattr(binning.BinnedClicks, "total", spy_total)
    models = BoostedTrees.fit_each(df, shared_encoding, encodings, settings)
    assert histogram_counts[0] == len(shared_encoding.inputs)
    assert models[0].trees == models[1].trees != models[2].trees
    for encoding, model in zip(encodings[1:], models[1:], strict=True):
        assert model.trees == BoostedTrees.fit(df, encoding, settings).trees


def test_clicks_are_partitioned_evenly_into_large_blocks(spark):
    df = spark.range(200_000, numPartitions=1)
    df = df.selectExpr("id AS click_id", "id % 7 AS a", f"int(id % 2) AS {LABEL}")

    def get_block_stats(block):
        return np.array([1, len(block["draws"]), len(block["draws"]) >= 100_000])

    with binning.BinnedClicks(
        df, binning.Bins(Encoding(["a"]), [np.array([2.5])])
    ) as binned:
        block_count, row_count, large_block_count = binned.total(get_block_stats)
    assert (row_count, large_block_count) == (200_000, block_count)


def test_persisting_margins_adds_no_jobs(spark, clicks, monkeypatch):
    models = []

    def fit():
        models.append(BoostedTrees.fit(clicks, ENCODING, NO_SAMPLING_SETTINGS))

    baseline_jobs = count_spark_jobs(spark, fit)
    monkeypatch.setattr(binning, "MAX_PENDING_SPLITS", 1)
    assert count_spark_jobs(spark, fit) == baseline_jobs
    assert models[0].trees == models[1].trees


def test_additional_tree_does_not_repickle_code(clicks, monkeypatch):
    pickled = []
    original_reducer = Pickler.reducer_override

    def spy_reducer(pickler, obj):
        if (reduce_value := original_reducer(pickler, obj)) is not NotImplemented:
            pickled.append(obj)
        return reduce_value

    with Booster(
        clicks, ENCODING, [ENCODING], NO_SAMPLING_SETTINGS, newton=True
    ) as booster:
        booster.grow()
        monkeypatch.setattr(Pickler, "reducer_override", spy_reducer)
        booster.grow()
    assert len(pickled) == 0
