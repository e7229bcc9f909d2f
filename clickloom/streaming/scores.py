"""Streaming jobs that score clicks and blend model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from clickloom import storage
from clickloom.models.inputs import Encoding
from clickloom.models.screening import SHORT_TREES
from clickloom.models.trees import BoostedTrees
from clickloom.operators.incremental import Blend
from clickloom.operators.lookups import left_join_lookup
from clickloom.plans.feature_sets import BASE
from clickloom.sources.batch_table import BatchTable
from clickloom.sources.catalogues import active_models
from clickloom.sources.tables import LABEL, read_clicks, stream_table, with_time_fields
from clickloom.streaming.runner import run_micro_batches

IP_STATS = {
    "ip_clicks": "count(*)",
    "ip_channels": "count(DISTINCT channel)",
    "ip_apps": "count(DISTINCT app)",
}


def stream_blend_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a click's mean score to ``blend/`` once every active model has scored it.

    Its scores are buffered in ``pending/`` until then, and removed once blended.
    """
    output = storage.output_folder(spark, output_dir)
    blend = Blend(spark, output, active_models(spark, input_dir))
    run_micro_batches(stream_table(spark, input_dir, "test_scores"), output, blend.add)
    return blend.table.read()


def stream_score_clicks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a score to ``scores/`` for each click that arrives in the ``valid_clicks`` table.

    The first run builds ``address_stats/`` and ``model/`` from the training clicks. Later runs
    reuse both, so identical clicks get the same score regardless of when they arrive.
    """
    output = storage.output_folder(spark, output_dir)
    stats_dir = f"{output}/address_stats"
    model_dir = f"{output}/model"
    if not BoostedTrees.is_saved(spark, model_dir):
        _save_scorer(read_clicks(spark, input_dir, ["train"]), stats_dir, model_dir)

    model = BoostedTrees.load(spark, model_dir)
    stats = spark.read.parquet(stats_dir)
    table = BatchTable(spark, f"{output}/scores", "click_id bigint, score double")

    def score_batch(batch_id: str, clicks: DataFrame) -> None:
        table.write(batch_id, model.score(_with_ip_stats(clicks, stats)))

    click_stream = stream_table(spark, input_dir, "valid_clicks").drop(LABEL)
    run_micro_batches(with_time_fields(click_stream), output, score_batch)
    return table.read()


def _save_scorer(train_df: DataFrame, stats_dir: str, model_dir: str) -> None:
    aggregates = [expr(sql).alias(name) for name, sql in IP_STATS.items()]
    ip_aggregates = (
        train_df.filter(col("ip").isNotNull()).groupBy("ip").agg(*aggregates)
    )
    stats = storage.write_table(ip_aggregates, stats_dir)
    encoding = Encoding.fit(train_df, [*BASE, *IP_STATS], BASE)
    model = BoostedTrees.fit(_with_ip_stats(train_df, stats), encoding, SHORT_TREES)
    model.save(train_df.sparkSession, model_dir)


def _with_ip_stats(clicks: DataFrame, stats: DataFrame) -> DataFrame:
    return left_join_lookup(clicks, stats, ["ip"]).fillna(0, list(IP_STATS))
