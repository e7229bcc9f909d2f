"""Jobs that evaluate models, features and model diversity."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, isnull, lit

from clickloom import storage
from clickloom.functions.constants import unpivot_columns, create_small_df
from clickloom.functions.statistics import kolmogorov_tail, row_mean, row_median
from clickloom.models.rank_stacker import fully_scored
from clickloom.operators import approximate
from clickloom.operators.correlation import (
    PAIR_COLUMNS,
    kendall_tau,
    pearson_and_spearman,
    compute_score_ranks,
    build_score_vectors,
)
from clickloom.operators.features import add_numbered_features
from clickloom.operators.metrics import Pairs, ks_distances, roc_auc
from clickloom.operators.ranking import with_rank
from clickloom.operators.scores import model_columns, model_names, unpivot_scores
from clickloom.plans.blending import LEAD_MODEL
from clickloom.session import run_concurrently
from clickloom.sources.catalogues import active_models, read_feature_specs
from clickloom.sources.score_sources import gather_scores
from clickloom.sources.tables import (
    CLICK_KEY,
    LABEL,
    LABELLED_SPLITS,
    SCORED_SPLITS,
    filter_splits,
    read_clicks,
    read_scores,
    read_table,
)

# Round values before ranking so that floating-point error does not break true ties.
BLEND_DECIMALS = 12
FEATURE_DECIMALS = 6


def check_score_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count null scores, scores for unknown clicks and unscored clicks per split and model."""
    scores = read_scores(spark, input_dir)
    clicks = read_clicks(spark, input_dir, SCORED_SPLITS).select(*CLICK_KEY)
    score_counts = (
        scores.join(clicks.withColumn("known", lit(True)), list(CLICK_KEY), "left")
        .groupBy("split", "model")
        .agg(
            count("*").alias("score_rows"),
            count_if(isnull("score")).alias("null_scores"),
            count_if(isnull("known")).alias("unknown_clicks"),
        )
    )
    sizes = dict(clicks.groupBy("split").count().collect())
    base_models = read_table(spark, input_dir, "base_models").select("model")
    models = model_names(base_models.union(scores.select("model")))
    expected = [
        (split, model, sizes.get(split, 0))
        for split in SCORED_SPLITS
        for model in models
    ]
    return (
        create_small_df(spark, expected, "split string, model string, clicks bigint")
        .join(score_counts, ["split", "model"], "left")
        .fillna(0)
        .withColumn("missing_clicks", expr("clicks - (score_rows - unknown_clicks)"))
        .withColumn(
            "complete", expr("null_scores + unknown_clicks + missing_clicks = 0")
        )
        .drop("clicks")
    )


def model_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's exact validation AUC and join its leaderboard score."""
    leaderboard = read_table(spark, input_dir, "base_models").select(
        "model", "lb_score"
    )
    return roc_auc(_read_labelled_scores(spark, input_dir), ["model"]).join(
        leaderboard, "model", "left"
    )


def model_auc_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact validation AUC per model and hour, as the test set covers only some hours."""
    scores = _read_labelled_scores(spark, input_dir).dropna(subset=["score", LABEL])
    return roc_auc(scores, ["model", "hour"])


def approx_model_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each model's validation AUC to within 0.001 using a fixed-size histogram."""
    return approximate.approx_auc(_read_labelled_scores(spark, input_dir), ["model"])


def compare_blends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the validation AUC of the active models' mean, median and rank-sum blends."""
    models = active_models(spark, input_dir)
    clicks = read_table(spark, input_dir, "valid_clicks")
    scored = storage.stage(
        fully_scored(read_scores(spark, input_dir, ["valid"]), clicks, models)
    )

    columns = model_columns(models)
    averages = [
        F.round(blend(columns), BLEND_DECIMALS) for blend in (row_mean, row_median)
    ]
    unpivot_expr = unpivot_columns(["mean", "median"], averages).alias("blend", "score")
    score_blends = scored.select(LABEL, unpivot_expr)
    rank_blend = (
        with_rank(unpivot_scores(scored, models), ["model"])
        .groupBy("click_id", LABEL)
        .agg(lit("rank").alias("blend"), F.sum("rank").alias("score"))
        .drop("click_id")
    )
    metrics = roc_auc(score_blends.unionByName(rank_blend), ["blend"])
    blends = create_small_df(spark, [("mean",), ("median",), ("rank",)], "blend string")
    return blends.join(metrics, "blend", "left").selectExpr(
        "blend", "ifnull(installs + non_installs, 0) AS clicks", "auc"
    )


def feature_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each declared feature's validation AUC from its raw values, ranking nulls lowest."""
    specs = read_feature_specs(spark, input_dir)
    names = [spec.name for spec in specs]
    enriched, columns = add_numbered_features(
        read_clicks(spark, input_dir, LABELLED_SPLITS), specs
    )
    feature_values = filter_splits(enriched, "valid").select(
        LABEL, unpivot_columns(names, columns).alias("feature", "value")
    )
    score = coalesce(F.round("value", FEATURE_DECIMALS), lit(-math.inf))
    metrics = roc_auc(feature_values.withColumn("score", score), ["feature"])
    features = create_small_df(spark, [(name,) for name in names], "feature string")
    return features.join(metrics, "feature", "left").select("feature", "auc")


def score_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the distribution shift between each model's validation and test scores.

    Stacking assumes similar distributions, so a large Kolmogorov-Smirnov distance is a warning.
    """
    distances = ks_distances(
        read_scores(spark, input_dir), "split", [SCORED_SPLITS], ["model"]
    )
    return distances.selectExpr(
        "model", "rows_a AS valid_rows", "rows_b AS test_rows", "ks"
    )


def model_diversity(
    spark: SparkSession, input_dir: str, *, model: str = LEAD_MODEL
) -> DataFrame:
    """Compare one model's test scores with every other model's, since diverse models blend best.

    Returns the exact Pearson, Spearman and Kendall correlations and Kolmogorov-Smirnov results.
    """
    scores = read_table(spark, input_dir, "test_scores")
    pairs = [(model, other) for other in model_names(scores) if other != model]
    return _compute_diversity(scores, pairs).drop("candidate")


def compare_score_files(
    spark: SparkSession,
    input_dir: str,
    csv_dir: str | None = None,
    sources: Sequence[str] = (),
) -> DataFrame:
    """Compare each external test prediction file with every other file and loaded model.

    Uses the same metrics as :func:`model_diversity`. See :func:`gather_scores` for ``csv_dir`` and
    ``sources``. Models from ``sources`` are also treated as candidates.
    """
    loaded = gather_scores(spark, input_dir, ["test"], csv_dir, sources)
    models = model_names(loaded.scores)
    pairs = [(a, b) for a in sorted(loaded.delivered) for b in models if b != a]
    return _compute_diversity(loaded.scores, pairs)


def score_correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman test score correlations to find redundant models."""
    scores = read_table(spark, input_dir, "test_scores")
    pairs = list(combinations(model_names(scores), 2))
    vectors = storage.stage(build_score_vectors(scores, pairs))
    return _build_pair_report(
        spark, pairs, pearson_and_spearman(compute_score_ranks(vectors, pairs), pairs)
    )


def approx_model_diversity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate Kendall's tau-b (within 0.01) and KS distance (within 0.005) for each model pair."""
    scores = read_table(spark, input_dir, "test_scores")
    pairs = list(combinations(model_names(scores), 2))
    cuts = approximate.quantile_cuts(scores, ["model"])
    metrics = run_concurrently(
        spark,
        lambda: approximate.approx_kendall(scores, pairs, cuts),
        lambda: approximate.approx_ks(scores, pairs, cuts),
    )
    return _build_pair_report(spark, pairs, *metrics).drop("rows_a", "rows_b")


def _read_labelled_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    labels = read_clicks(spark, input_dir, ["valid"]).select("click_id", LABEL, "hour")
    return read_table(spark, input_dir, "valid_scores").join(labels, "click_id", "left")


def _compute_diversity(scores: DataFrame, pairs: Pairs) -> DataFrame:
    """Return one row of diversity metrics per (candidate, model) pair.

    The metrics are symmetric, so they are computed once per unordered pair.
    """
    spark = scores.sparkSession
    unique_pairs = sorted({tuple(sorted(pair)) for pair in pairs})
    vectors = storage.stage(build_score_vectors(scores, unique_pairs))
    ranks, distances = run_concurrently(
        spark,
        lambda: storage.stage(compute_score_ranks(vectors, unique_pairs)),
        lambda: storage.stage(ks_distances(scores, "model", unique_pairs)),
    )
    metrics = (
        pearson_and_spearman(ranks, unique_pairs),
        kendall_tau(ranks, unique_pairs),
        distances,
    )
    schema = "candidate string, model string, model_a string, model_b string"
    pairs_df = create_small_df(
        spark, [(*pair, *sorted(pair)) for pair in pairs], schema
    )
    report = pairs_df.join(
        _build_pair_report(spark, unique_pairs, *metrics), ["model_a", "model_b"]
    )
    scaled_ks = expr("ks * sqrt(try_divide(double(rows_a) * rows_b, rows_a + rows_b))")
    with_p_value = report.withColumn("x", scaled_ks).withColumn(
        "ks_p", kolmogorov_tail(col("x"))
    )
    metric_columns = ["pairs", "pearson", "spearman", "kendall", "ks", "ks_p"]
    return with_p_value.select("candidate", "model", *metric_columns)


def _build_pair_report(
    spark: SparkSession, pairs: Pairs, *measures: DataFrame
) -> DataFrame:
    """Join the metrics into one row per model pair, including pairs with no clicks in common."""
    report = create_small_df(spark, pairs, "a string, b string")
    for measure in measures:
        report = report.join(measure, list(PAIR_COLUMNS), "left")
    return report.fillna(0, "pairs").withColumnsRenamed(
        {"a": "model_a", "b": "model_b"}
    )
