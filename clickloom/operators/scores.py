"""Reshape and adjust model scores, which are stored as (click_id, model, score)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from clickloom.functions.constants import collect_catalogue, unpivot_columns
from clickloom.operators.duplicates import with_duplicate_flags
from clickloom.operators.ranking import with_dense_rank
from clickloom.operators.slices import repartition_by_size

# Dense ranks divided by this stay distinct when written with 8 decimals.
DENSE_RANK_SCALE = 100_000_000
REPEATED_CLICK_SCORE = 0.01
EXTRAPOLATION_STEP = 0.01


def model_names(scores_df: DataFrame) -> list[str]:
    """Return the distinct model names, sorted in byte order."""
    return [
        row.model for row in collect_catalogue(scores_df.select("model").distinct())
    ]


def model_columns(models: Sequence[str]) -> list[str]:
    """Return a column name per model. Names are positional because model names are free text."""
    return [f"model_{i}" for i in range(len(models))]


def pivot_scores(
    scores_df: DataFrame,
    models: Sequence[str],
    keys: Sequence[str] = ("click_id",),
    value: str = "score",
    complete: bool = True,
    row_count: int = 0,
) -> DataFrame:
    """Pivot to one row per click with :func:`model_columns`, in one shuffle for all models.

    If ``complete`` is set, only clicks with a row from every model are kept. A model may score a
    click only once. Pass the ``row_count`` of ``scores_df`` to bound partition size on large tables.
    """
    pivot_exprs = [
        F.max(when(col("model") == model, col(value))).alias(column)
        for model, column in zip(models, model_columns(models), strict=True)
    ]
    # Partition by click_id alone so the result joins to one split's clicks without another shuffle.
    partition_keys = ["click_id"] if "click_id" in keys else keys
    filtered_df = repartition_by_size(
        scores_df.filter(col("model").isin(*models)), row_count, *partition_keys
    )
    wide_df = filtered_df.groupBy(*keys).agg(count("*").alias("_models"), *pivot_exprs)
    return (
        wide_df.filter(col("_models") == len(models)) if complete else wide_df
    ).drop("_models")


def unpivot_scores(wide_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Unpivot :func:`model_columns` into ``model`` and ``score``, keeping the other columns."""
    columns = model_columns(models)
    return wide_df.select(
        "*", unpivot_columns(models, columns).alias("model", "score")
    ).drop(*columns)


def with_dense_score(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add the scaled dense rank of a score, which preserves its ordering in a submission file."""
    ranked_df = with_dense_rank(df, score_col)
    return ranked_df.withColumn(output_col, col("dense_rank") / DENSE_RANK_SCALE).drop(
        "dense_rank"
    )


def override_duplicate_scores(
    submission_df: DataFrame,
    clicks: DataFrame,
    override_score: float = REPEATED_CLICK_SCORE,
) -> DataFrame:
    """Assign a fixed score to every click with a later duplicate, and flag it as ``overridden``."""
    duplicates_df = with_duplicate_flags(clicks).filter("has_later_copy")
    flagged_df = submission_df.join(
        duplicates_df.select("click_id", "has_later_copy"), "click_id", "left"
    )
    is_overridden = col("has_later_copy").isNotNull()
    new_score = when(is_overridden, override_score).otherwise(col("score"))
    return flagged_df.select(
        "click_id", new_score.alias("score"), is_overridden.alias("overridden")
    )


def extrapolate_from_prior(
    new: DataFrame, prior_df: DataFrame, step: float = EXTRAPOLATION_STEP
) -> DataFrame:
    """Extrapolate each score to ``new + step * (new - prior)``, without clipping."""
    joined_df = new.join(
        prior_df.select("click_id", col("score").alias("_old")), "click_id"
    )
    extrapolated_score = col("score") + step * (col("score") - col("_old"))
    return joined_df.select("click_id", extrapolated_score.alias("score"))
