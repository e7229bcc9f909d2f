"""Jobs that train a base model on the train split and score the validation and test splits.

Each ``train_score_*`` job returns (split, click_id, score) and writes ``valid_scores/`` and
``submission/`` (gzip CSV), ``model/`` and ``report/`` to its output directory. Tree models also
write ``top_features/``. Jobs with early stopping take a stopping ``metric``: ``auc``, ``log_loss``
or a custom :class:`Metric`.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from clickloom import storage
from clickloom.functions.constants import create_small_df
from clickloom.models.neural import NetworkSettings
from clickloom.models.recipes import ClickModel, Recipe
from clickloom.models.screening import SHORT_TREES
from clickloom.models.stopping_metrics import AUC, Metric
from clickloom.models.trees import BoostedTrees, TreeSettings
from clickloom.operators.feature_set import FeatureSet
from clickloom.operators.metrics import auc_per_column
from clickloom.plans import feature_sets
from clickloom.session import parallel_map, release_shuffles
from clickloom.sources.score_files import DECIMALS, write_split_scores
from clickloom.sources.tables import (
    CLICK_KEY,
    LABEL,
    LABELLED_SPLITS,
    SCORED_SPLITS,
    filter_splits,
    read_clicks,
)

# Tuned hyperparameters for the base models. Unspecified values use the TreeSettings defaults.
DEEP_TREES = TreeSettings(
    rounds=100,
    depth=6,
    rate=0.1406,
    install_weight=500,
    bins=256,
    row_sample=1,
    column_sample=0.1,
)


def make_deep_recipe(features: FeatureSet) -> Recipe:
    """Return a spec for a fixed number of deep trees that treat every feature as numeric."""
    return Recipe(replace(features, categories=()), DEEP_TREES)


MAIN = Recipe(feature_sets.MAIN, TreeSettings(rounds=3000, patience=60))
GROUP_STATS = Recipe(feature_sets.GROUP_STATS, TreeSettings(rounds=2000, patience=50))
GAPS = Recipe(feature_sets.GAPS, TreeSettings(rounds=1000, patience=30, rate=0.1))
WIDE_GAPS = Recipe(feature_sets.WIDE_GAPS, GAPS.settings)
HOURLY_COUNTS = Recipe(
    feature_sets.HOURLY_COUNTS,
    TreeSettings(
        rounds=1000,
        patience=50,
        depth=4,
        rate=0.1,
        install_weight=99.7,
        column_sample=0.7,
    ),
)
SIMPLE_COUNTS = Recipe(
    feature_sets.SIMPLE_COUNTS,
    TreeSettings(rounds=1500, patience=60, rate=0.15, install_weight=99),
)
NEURAL_EMBEDDING = Recipe(feature_sets.NEURAL_EMBEDDING, NetworkSettings())
NEURAL_DENSE = Recipe(feature_sets.NEURAL_DENSE, NetworkSettings())
NEXT_CLICK_ONLY = Recipe(feature_sets.NEXT_CLICK_ONLY, SHORT_TREES)
SHORT_MAIN = Recipe(feature_sets.MAIN, SHORT_TREES)

REPRESENTATIVE_RECIPES = {
    "train_score_main": MAIN,
    "train_score_simple_counts_deep": make_deep_recipe(feature_sets.SIMPLE_COUNTS),
    "train_score_neural_dense": NEURAL_DENSE,
}

# Each backtest date stages features for up to the entire log. The number of dates that run in
# parallel is capped to keep their combined row count within this limit.
BACKTEST_ROWS_AT_ONCE = 10_000_000

_BACKTEST_SCHEMA = (
    "split string, click_id bigint, click_date date, fit_clicks bigint, score double, "
    "date_auc double"
)


def train_and_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    recipe: Recipe,
    metric: str | Metric = "auc",
    decimals: int | None = DECIMALS,
) -> DataFrame:
    """Train and save the model defined by ``recipe``, then score the validation and test splits."""
    output_path = storage.output_folder(spark, output_dir)
    features_df = _build_feature_table(spark, input_dir, recipe)
    model = recipe.fit(features_df, metric)
    model.save(spark, f"{output_path}/model")
    storage.write_json(spark, model.report, f"{output_path}/report")
    if isinstance(model.learner, BoostedTrees):
        storage.write_table(
            model.learner.top_predictors(spark), f"{output_path}/top_features"
        )

    scored_df = model.learner.score(filter_splits(features_df, *SCORED_SPLITS))
    return write_split_scores(scored_df, output_path, decimals)


def train_score_main(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    metric: str | Metric = "auc",
) -> DataFrame:
    """Train shallow trees with early stopping on the main features; write full-precision scores."""
    return train_and_score(spark, input_dir, output_dir, MAIN, metric, decimals=None)


def train_score_group_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    metric: str | Metric = "auc",
) -> DataFrame:
    """Train shallow trees with early stopping on group statistics."""
    return train_and_score(spark, input_dir, output_dir, GROUP_STATS, metric)


def train_score_gaps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    metric: str | Metric = "auc",
) -> DataFrame:
    """Train shallow trees with early stopping on group statistics and click gaps."""
    return train_and_score(spark, input_dir, output_dir, GAPS, metric)


def train_score_wide_gaps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    metric: str | Metric = "auc",
) -> DataFrame:
    """Train shallow trees with early stopping on the wide set of click gaps."""
    return train_and_score(spark, input_dir, output_dir, WIDE_GAPS, metric)


def train_score_hourly_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    metric: str | Metric = "auc",
) -> DataFrame:
    """Train shallow trees with early stopping on weekday and hour counts."""
    return train_and_score(spark, input_dir, output_dir, HOURLY_COUNTS, metric)


def train_score_simple_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    metric: str | Metric = "auc",
) -> DataFrame:
    """Train shallow trees with early stopping on counts down to the minute and categorical IP."""
    return train_and_score(spark, input_dir, output_dir, SIMPLE_COUNTS, metric)


def train_score_group_stats_deep(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train 100 deep trees on group statistics, without validation."""
    return train_and_score(
        spark, input_dir, output_dir, make_deep_recipe(feature_sets.GROUP_STATS)
    )


def train_score_gaps_deep(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train 100 deep trees on group statistics and click gaps, without validation."""
    return train_and_score(
        spark, input_dir, output_dir, make_deep_recipe(feature_sets.GAPS)
    )


def train_score_hourly_counts_deep(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train 100 deep trees on weekday and hour counts, without validation."""
    return train_and_score(
        spark, input_dir, output_dir, make_deep_recipe(feature_sets.HOURLY_COUNTS)
    )


def train_score_simple_counts_deep(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train 100 deep trees on counts down to the minute, without validation."""
    return train_and_score(
        spark, input_dir, output_dir, make_deep_recipe(feature_sets.SIMPLE_COUNTS)
    )


def train_score_neural_embedding(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a neural network on the category codes and three counts, all one-hot encoded."""
    return train_and_score(spark, input_dir, output_dir, NEURAL_EMBEDDING)


def train_score_neural_dense(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a neural network on one-hot encoded category codes and six numeric counts."""
    return train_and_score(spark, input_dir, output_dir, NEURAL_DENSE)


def early_stopping_curve(
    spark: SparkSession,
    input_dir: str,
    *,
    recipe: Recipe = MAIN,
    metric: str | Metric = "auc",
) -> DataFrame:
    """Return the exact train and validation AUC for each boosting round until early stopping."""
    curves = {"train_auc": ("train", AUC), "valid_auc": ("valid", AUC)}
    return _compute_learning_curves(spark, input_dir, recipe, metric, curves)


def early_stopping_by_metric(
    spark: SparkSession,
    input_dir: str,
    *,
    recipe: Recipe = MAIN,
    metric: str | Metric = "log_loss",
) -> DataFrame:
    """Stop early on ``metric`` and return its train and validation curves, plus validation AUC."""
    curves = {
        "train_loss": ("train", None),
        "valid_loss": ("valid", None),
        "valid_auc": ("valid", AUC),
    }
    return _compute_learning_curves(spark, input_dir, recipe, metric, curves)


def top_features(
    spark: SparkSession,
    input_dir: str,
    *,
    recipe: Recipe = MAIN,
    metric: str | Metric = "auc",
) -> DataFrame:
    """Return the top ten features by tree split count, up to the best round."""
    model = recipe.fit(_build_feature_table(spark, input_dir, recipe), metric)
    return model.learner.top_predictors(spark)


def backtest_by_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = SHORT_MAIN,
) -> DataFrame:
    """Score each date's labelled clicks with a small model trained on all earlier dates.

    To prevent leakage, features use only clicks up to the end of the date, so neither later clicks
    nor the date's own labels affect a score. A date is skipped unless its training data contains
    both classes. Each date's AUC is added to its rows and written to ``report/``.
    """
    output_path = storage.output_folder(spark, output_dir)
    clicks = read_clicks(spark, input_dir, LABELLED_SPLITS)
    clicks = clicks.withColumn("click_date", col("click_time").cast("date"))
    feature_set = replace(
        recipe.features, copied=(*recipe.features.copied, "click_date")
    )

    cumulative_clicks = 0
    cumulative_installs = 0
    train_counts = {}
    daily_counts = clicks.groupBy("click_date").agg(F.count("*"), F.sum(LABEL))
    for date, count, installs in sorted(daily_counts.collect()):
        if 0 < cumulative_installs < cumulative_clicks:
            train_counts[date] = cumulative_clicks
        cumulative_clicks = cumulative_clicks + count
        cumulative_installs = cumulative_installs + installs

    @storage.keeps_only_result
    def backtest_date(date) -> DataFrame:
        features_df = storage.stage(
            feature_set.build(clicks.filter(col("click_date") <= date))
        )
        # Click IDs repeat across splits, but training requires unique IDs.
        train_overrides = {"split": lit("train"), "click_id": xxhash64(*CLICK_KEY)}
        model = recipe.fit(
            features_df.filter(col("click_date") < date).withColumns(train_overrides)
        )
        scored_df = model.learner.score(features_df.filter(col("click_date") == date))
        return scored_df.select(*CLICK_KEY, "click_date", LABEL, "score")

    scores_by_date, dates = {}, list(train_counts)
    parallelism = max(BACKTEST_ROWS_AT_ONCE // max(cumulative_clicks, 1), 1)
    for start in range(0, len(dates), parallelism):
        batch = dates[start : start + parallelism]
        scores_by_date.update(
            zip(batch, parallel_map(spark, backtest_date, batch), strict=True)
        )
        release_shuffles(spark)
    aucs = parallel_map(
        spark, lambda df: auc_per_column(df, ["score"])[0], scores_by_date.values()
    )
    storage.write_json(
        spark,
        dict(zip(map(str, scores_by_date), aucs, strict=True)),
        f"{output_path}/report",
    )

    result_df = create_small_df(spark, [], _BACKTEST_SCHEMA)
    for (date, scores), auc in zip(scores_by_date.items(), aucs, strict=True):
        date_metrics = {"fit_clicks": lit(train_counts[date]), "date_auc": lit(auc)}
        result_df = result_df.unionByName(scores.withColumns(date_metrics).drop(LABEL))
    return result_df


def score_from_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
) -> DataFrame:
    """Score the validation and test clicks with the ``model/`` saved by any training job.

    Runs inference only and reads no labels; train clicks are used only to compute features. Writes
    ``valid_scores/`` and ``submission/``.
    """
    clicks = read_clicks(spark, input_dir).withColumn(LABEL, lit(None).cast("int"))
    scored_df = filter_splits(
        ClickModel.load(spark, model_dir).score(clicks), *SCORED_SPLITS
    )
    return write_split_scores(
        scored_df, storage.output_folder(spark, output_dir), decimals=None
    )


def score_clicks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    recipes: Mapping[str, Recipe] = REPRESENTATIVE_RECIPES,
) -> DataFrame:
    """Train and save a model for each recipe, then reload it and score the clicks.

    Each model gets a subdirectory with its ``model/`` and scores. ``fitted_score`` comes from the
    original in-memory model.
    """
    output_path = storage.output_folder(spark, output_dir)

    @storage.keeps_only_result
    def run_round_trip(name: str) -> DataFrame:
        run_path = f"{output_path}/{storage.sanitize_folder_name(name)}"
        features_df = _build_feature_table(spark, input_dir, recipes[name])
        model = recipes[name].fit(features_df)
        model.save(spark, f"{run_path}/model")
        fitted_scores = model.learner.score(
            filter_splits(features_df, *SCORED_SPLITS), "fitted_score"
        )
        reloaded_scores = score_from_folder(
            spark, input_dir, run_path, model_dir=f"{run_path}/model"
        )
        comparison_df = fitted_scores.select(*CLICK_KEY, "fitted_score").join(
            reloaded_scores, list(CLICK_KEY)
        )
        return comparison_df.select(lit(name).alias("model"), "*")

    return reduce(DataFrame.union, parallel_map(spark, run_round_trip, recipes))


def score_with_saved_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a small model, save it to ``model/``, and score with it before and after reloading."""
    model_dir = f"{storage.output_folder(spark, output_dir)}/model"
    features_df = _build_feature_table(spark, input_dir, NEXT_CLICK_ONLY)
    model = NEXT_CLICK_ONLY.fit(features_df)
    model.save(spark, model_dir)
    fitted_scores = model.learner.score(
        filter_splits(features_df, *SCORED_SPLITS), "fitted_score"
    )
    comparison_df = ClickModel.load(spark, model_dir).learner.score(fitted_scores)
    return comparison_df.select(*CLICK_KEY, "fitted_score", "score")


def _compute_learning_curves(
    spark: SparkSession,
    input_dir: str,
    recipe: Recipe,
    metric: str | Metric,
    curves: Mapping[str, tuple[str, Metric | None]],
) -> DataFrame:
    """Return a row per round and a column per (split, metric). None selects the stopping metric."""
    features_df = _build_feature_table(spark, input_dir, recipe)
    run = recipe.boost(features_df, metric)

    def compute_curve(name: str) -> list[float | None]:
        split = curves[name][0]
        eval_metric = curves[name][1] or run.metric
        if (split, eval_metric) == ("valid", run.metric):
            return run.curve
        return run.measure(filter_splits(features_df, split), eval_metric)

    rounds = enumerate(
        zip(*parallel_map(spark, compute_curve, curves), strict=True), start=1
    )
    rows = [
        (round_number, *values, round_number == run.best_round)
        for round_number, values in rounds
    ]
    metrics_ddl = "".join(f"{name} double, " for name in curves)
    return create_small_df(spark, rows, f"round int, {metrics_ddl}is_best boolean")


def _build_feature_table(
    spark: SparkSession, input_dir: str, recipe: Recipe
) -> DataFrame:
    return recipe.features.build(read_clicks(spark, input_dir), staged_by=["split"])
