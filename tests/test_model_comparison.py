"""Test exact and approximate model metrics against brute-force pairwise implementations."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from clickloom import storage
from clickloom.functions.statistics import kolmogorov_tail
from clickloom.operators.approximate import quantile_cuts
from clickloom.operators.correlation import (
    count_inversions,
    kendall_tau,
    compute_score_ranks,
    build_score_vectors,
)
from clickloom.plans import blending, candidates, evaluation
from clickloom.sources.tables import read_table
from tests import made_up
from tests.support import auc, to_indexed_pandas, kendall, ks, physical_plan


def to_long_format(wide):
    return (
        wide.rename_axis("click_id")
        .reset_index()
        .melt("click_id", None, "model", "score")
    )


def to_wide_format(scores):
    return scores.pivot(index="click_id", columns="model", values="score")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    """Generate more distinct scores than buckets, clustered or tied so fixed-width binning fails."""
    rng = np.random.default_rng(3)
    labels = (rng.random(3000) < 0.5).astype(int)
    smooth, other = (
        1 / (1 + np.exp(-labels - rng.normal(size=3000))) for _ in range(2)
    )
    wide = pd.DataFrame(
        {
            "smooth": smooth,
            "crowded": 1 - 1e-9 * (2 - smooth - other),
            "tied": np.where(rng.random(3000) < 0.95, 0, other),
            "rare": np.where(smooth >= np.sort(smooth)[-9], other, np.nan),
        }
    )
    clicks = pd.DataFrame({"click_id": wide.index, "is_attributed": labels}).assign(
        **dict.fromkeys(["ip", "app", "device", "os", "channel"], 1),
        click_time=pd.Timestamp(0),
    )
    tables = {
        "valid_clicks": clicks,
        "valid_scores": to_long_format(wide),
        "test_scores": to_long_format(wide),
    }
    return (
        made_up.write_tables(tables, tmp_path_factory.mktemp("awkward")),
        wide,
        labels,
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 12), max_size=70))
def test_count_inversions_matches_brute_force(values):
    expected = sum(a > b for i, a in enumerate(values) for b in values[i:])
    assert count_inversions(np.array(values)) == expected


def test_kolmogorov_tail_matches_known_values_in_both_branches(spark):
    expected = {
        0.0: 1,
        0.1: 1,
        0.5: 0.9639452437,
        1.0: 0.2699996717,
        2.0: 0.0006709252558,
        11.0: 0,
    }
    points = spark.createDataFrame([(x,) for x in expected], "x double")
    assert dict(
        points.select("x", kolmogorov_tail(col("x"))).collect()
    ) == pytest.approx(expected)


def test_diversity_matches_expected_values(spark, tmp_path):
    wide = pd.DataFrame(
        {"a": [0.1, 0.4, 0.4, 0.2, 0.8, 0.9], "b": [0.2, 0.1, 0.6, 0.3, 0.6, 0.5]}
    )
    input_dir = made_up.write_tables(
        {"test_scores": to_long_format(wide.assign(blank=np.nan))}, tmp_path
    )
    b, blank = (
        evaluation.model_diversity(spark, input_dir, model="a")
        .orderBy("model")
        .collect()
    )
    assert b[1:6] == pytest.approx(
        (6, 0.632860, 0.514706, 0.357143, 0.333333), abs=1e-6
    )
    assert blank == ("blank", 0, None, None, None, None, None)


def test_diversity_is_null_when_reference_model_has_no_scores(spark, odd_dir):
    rows = evaluation.model_diversity(spark, odd_dir, model="unscored").collect()
    assert len(rows) == 7
    assert {row[1:] for row in rows} == {(0, None, None, None, None, None)}


def test_diversity_with_ties_nulls_and_a_constant_model(cramped, odd_dir, odd_tables):
    wide = to_wide_format(odd_tables["test_scores"])
    report = to_indexed_pandas(evaluation.model_diversity(cramped, odd_dir), "model")
    assert report.loc["fir", ["pearson", "spearman", "kendall"]].isna().all()
    for model, row in report.drop("fir").iterrows():
        paired_scores = wide[["alder", model]].dropna()
        x = paired_scores["alder"]
        y = paired_scores[model]
        expected = len(x), x.corr(y), x.rank().corr(y.rank()), kendall(x, y)
        assert (row.pairs, row.pearson, row.spearman, row.kendall) == pytest.approx(
            expected
        )
        assert row.ks == pytest.approx(ks(wide["alder"], wide[model]))


def assert_kendall_in_small_blocks(spark, input_dir, wide, pairs):
    vectors = storage.stage(
        build_score_vectors(read_table(spark, input_dir, "test_scores"), pairs)
    )
    ranked = storage.stage(compute_score_ranks(vectors, pairs))
    actual = {
        (a, b): tau for a, b, tau in kendall_tau(ranked, pairs, block_rows=7).collect()
    }
    expected = {
        pair: kendall(*wide[list(pair)].dropna().to_numpy().T) for pair in pairs
    }
    assert actual == pytest.approx(expected)


def test_kendall_across_many_blocks(spark, odd_dir, odd_tables):
    wide = to_wide_format(odd_tables["test_scores"])
    pairs = [("cedar", "birch"), ("elm", "cedar")]
    assert_kendall_in_small_blocks(spark, odd_dir, wide, pairs)


def test_kendall_with_tie_groups_smaller_and_larger_than_a_block(spark, tmp_path):
    rng = np.random.default_rng(5)
    tie_sizes = [1, 1, 1, 2, 3, 6, 7, 8, 13, 14, 15, 60]
    wide = pd.DataFrame(
        {
            name: rng.permutation(np.repeat(rng.random(len(tie_sizes)), tie_sizes))
            for name in ("a", "b", "c")
        }
    )
    wide.loc[::4, "c"] = np.nan
    input_dir = made_up.write_tables({"test_scores": to_long_format(wide)}, tmp_path)
    assert_kendall_in_small_blocks(
        spark, input_dir, wide, [("a", "b"), ("c", "a"), ("b", "c")]
    )


def test_approx_auc_is_within_tolerance(spark, awkward):
    input_dir, wide, labels = awkward
    report = to_indexed_pandas(evaluation.approx_model_auc(spark, input_dir), "model")
    for model in ("smooth", "crowded", "tied"):
        assert report.installs[model] == labels.sum()
        assert report.auc[model] == pytest.approx(auc(labels, wide[model]), abs=0.001)


def test_approx_ranks_are_within_tolerance_and_preserve_ties_and_order(spark, awkward):
    input_dir, wide, _ = awkward
    ranked = blending.approx_rank_normalize(spark, input_dir)
    assert "SortMergeJoin" not in physical_plan(ranked)
    percentile_ranks = to_indexed_pandas(ranked, ["model", "click_id"]).rank_share
    for model, scores in wide.items():
        np.testing.assert_allclose(
            percentile_ranks[model], scores.rank() / len(scores), atol=0.001
        )
        ranks_by_score = percentile_ranks[model].groupby(scores)
        assert (ranks_by_score.nunique() == 1).all()
        assert ranks_by_score.first().is_monotonic_increasing


def test_approx_diversity_is_within_tolerance_even_when_overlap_spans_few_buckets(
    spark, awkward
):
    input_dir, wide, _ = awkward
    rows = evaluation.approx_model_diversity(spark, input_dir).collect()
    assert len(rows) == 6
    for a, b, pair_count, tau, ks_statistic in rows:
        paired_scores = wide[[a, b]].dropna()
        assert pair_count == len(paired_scores)
        assert tau == pytest.approx(
            kendall(paired_scores[a], paired_scores[b]), abs=0.01
        ) or (tau is None and paired_scores.nunique().min() < 2)
        assert ks_statistic == pytest.approx(ks(wide[a], wide[b]), abs=0.005)


def test_quantile_cuts_rejects_too_many_groups(spark):
    scores = spark.range(2000).selectExpr("id AS model", "0.5D AS score")
    with pytest.raises(ValueError, match="exact operators"):
        quantile_cuts(scores, ["model"])


def test_approx_distinct_counts_are_within_tolerance(spark, tmp_path, odd_tables):
    clicks = odd_tables["train_clicks"].sample(40_000, replace=True, random_state=0)
    clicks = clicks.reset_index(drop=True).assign(click_id=lambda pdf: pdf.index)
    clicks["ip"] = clicks.ip.mask(clicks.index >= 300, clicks.click_id + 1000)
    input_dir = made_up.write_tables({"train_clicks": clicks}, tmp_path)
    for name, estimate in to_indexed_pandas(
        candidates.approx_distinct_features(spark, input_dir)
    ).items():
        _, value_col, _, key_col = name.split("_")
        exact = clicks.groupby(key_col)[value_col].transform("nunique").astype(float)
        np.testing.assert_allclose(estimate, exact, rtol=0.05)
