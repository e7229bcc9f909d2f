"""Jobs that join, blend and post-process scores. Submissions are written to ``submission/``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom import storage
from clickloom.functions.statistics import row_mean, row_median
from clickloom.operators.approximate import with_approx_rank_share
from clickloom.operators.ranking import with_rank
from clickloom.operators.scores import (
    override_duplicate_scores,
    model_columns,
    model_names,
    extrapolate_from_prior,
    pivot_scores,
    with_dense_score,
)
from clickloom.sources.score_files import submit
from clickloom.sources.score_sources import gather_scores
from clickloom.sources.tables import LABEL, read_scores, read_table

LEAD_MODEL = "alder"
JOINED_MODELS = ("alder", "birch", "cedar", "elm", "fir", "gorse")

ScoreCombiner = Callable[[Sequence[str]], Column]


def rank_normalize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert scores to relative ranks per model and split, so all models share one scale."""
    ranked = with_rank(read_scores(spark, input_dir), ["split", "model"])
    return ranked.select("split", "model", "click_id", "rank_share")


def approx_rank_normalize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate relative ranks of test scores to within 0.001, without sorting or shuffling them."""
    ranked = with_approx_rank_share(
        read_table(spark, input_dir, "test_scores"), ["model"]
    )
    return ranked.select("model", "click_id", "rank_share")


def join_predictions(
    spark: SparkSession, input_dir: str, *, models: Sequence[str] = JOINED_MODELS
) -> DataFrame:
    """Pivot test scores to one column per model, keeping clicks with a row from every model."""
    pivoted = pivot_scores(read_table(spark, input_dir, "test_scores"), models)
    return pivoted.toDF("click_id", *models)


def blend_mean_submission(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Submit the mean of all models' test scores per click."""
    return submit(_blend_all(spark, input_dir, row_mean), output_dir, decimals=None)


def blend_score_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    sources: Sequence[str] = (),
) -> DataFrame:
    """Submit the mean score across external prediction files and the active and trained models.

    Only clicks with a row from every model are included. See :func:`gather_scores` for ``csv_dir``
    and ``sources``. Writes each model's source and excluded click count to ``report/``, and
    rejected lines to ``quarantine/``.
    """
    output_path = storage.output_folder(spark, output_dir)
    loaded = gather_scores(spark, input_dir, ["test"], csv_dir, sources)
    loaded.write_refusals(output_path)
    mean_scores = _blend(loaded.scores, sorted(loaded.chosen), row_mean)
    submission = submit(mean_scores, output_path, decimals=None)

    num_blended = submission.count()
    counts = dict(loaded.scores.groupBy("model").count().collect())
    report = {
        model: {"source": source, "clicks_left_out": counts.get(model, 0) - num_blended}
        for model, source in loaded.chosen.items()
    }
    storage.write_json(spark, report, f"{output_path}/report")
    return submission


def blend_median(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Submit the median of all models' test scores, which is robust to a single outlier model."""
    return submit(_blend_all(spark, input_dir, row_median), output_dir, decimals=None)


def dense_rank_submission(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resubmit the prior submission as scaled dense ranks to preserve ordering at 8 decimals."""
    ranked = with_dense_score(
        read_table(spark, input_dir, "prior_submission"), "score", LABEL
    )
    return submit(ranked.drop("score"), output_dir, gzip=False)


def override_duplicates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resubmit the prior submission with a low score for every duplicate click except the last."""
    submission = read_table(spark, input_dir, "prior_submission")
    adjusted = override_duplicate_scores(
        submission, read_table(spark, input_dir, "test_clicks")
    )
    return submit(adjusted.withColumnRenamed("score", LABEL), output_dir, gzip=False)


def extrapolate_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model: str = LEAD_MODEL,
) -> DataFrame:
    """Submit one model's test scores, extrapolated slightly away from the prior submission."""
    scores = read_table(spark, input_dir, "test_scores").filter(col("model") == model)
    extrapolated = extrapolate_from_prior(
        scores, read_table(spark, input_dir, "prior_submission")
    )
    return submit(
        extrapolated.withColumnRenamed("score", LABEL), output_dir, gzip=False
    )


def _blend_all(
    spark: SparkSession, input_dir: str, combine: ScoreCombiner
) -> DataFrame:
    scores = read_table(spark, input_dir, "test_scores")
    return _blend(scores, model_names(scores), combine)


def _blend(
    scores: DataFrame, models: Sequence[str], combine: ScoreCombiner
) -> DataFrame:
    blended_score = combine(model_columns(models))
    return pivot_scores(scores, models).select("click_id", blended_score.alias(LABEL))
