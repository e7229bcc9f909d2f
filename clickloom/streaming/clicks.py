"""Click features updated incrementally as files arrive in the ``train_clicks`` table.

Counts and sets use streaming aggregations, which pre-aggregate hot keys before the shuffle.
Order-dependent features use the batch operators, which can split a hot key into slices.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    lit,
    size,
    struct,
)

from clickloom import storage
from clickloom.functions.time import period_start
from clickloom.operators.incremental import ClickHistory, NextClicks
from clickloom.sources.tables import (
    CLICK_FIELDS,
    with_split,
    stream_table,
    with_time_fields,
)
from clickloom.streaming.runner import (
    run_micro_batches,
    upsert_stream_aggregate,
    stateful_session,
)

PERIOD_SECONDS = {"minute": 60, "hour": 3_600}
COUNTED_CODES = ("channel", "app", "device")


def stream_ip_time_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each IP's click counts per calendar minute and hour into ``counts/``."""
    output = storage.output_folder(spark, output_dir)
    click_time = col("click_time")
    periods = [
        struct(lit(unit), period_start(click_time, n))
        for unit, n in PERIOD_SECONDS.items()
    ]
    keys = ["ip", "unit", "window_start"]
    counts = (
        _clicks(stateful_session(spark), input_dir)
        .filter(col("ip").isNotNull())
        .select("ip", inline(array(*periods)).alias("unit", "window_start"))
        .groupBy(*keys)
        .agg(count("*").alias("clicks"))
    )
    return upsert_stream_aggregate(spark, counts, output, "counts", keys)


def stream_ip_distinct_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert per-IP click and exact distinct channel, app and device counts into ``addresses/``.

    Codes are in the range 0..65535, so the state per IP is bounded regardless of click volume.
    """
    output = storage.output_folder(spark, output_dir)
    distinct_counts = [
        size(collect_set(c)).cast("long").alias(f"uniq_{c}") for c in COUNTED_CODES
    ]
    clicks = _clicks(stateful_session(spark), input_dir).filter(col("ip").isNotNull())
    counts = clicks.groupBy("ip").agg(count("*").alias("clicks"), *distinct_counts)
    return upsert_stream_aggregate(spark, counts, output, "addresses", ["ip"])


def stream_duplicate_clicks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each group of duplicate clicks, with its first and last ID, into ``duplicates/``."""
    output = storage.output_folder(spark, output_dir)
    duplicates = (
        _clicks(stateful_session(spark), input_dir)
        .groupBy(*CLICK_FIELDS)
        .agg(
            F.min("click_id").alias("first_click_id"),
            F.max("click_id").alias("last_click_id"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    # A late duplicate can lower first_click_id, so use the click fields as the upsert key.
    return upsert_stream_aggregate(
        spark, duplicates, output, "duplicates", CLICK_FIELDS
    ).drop(*CLICK_FIELDS)


def stream_next_click(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the gap from each click to the same visitor's next click into ``next_clicks/``."""
    output = storage.output_folder(spark, output_dir)
    next_clicks = NextClicks(spark, f"{output}/next_clicks")
    run_micro_batches(_clicks(spark, input_dir), output, next_clicks.add)
    return next_clicks.read().select("click_id", "next_gap")


def stream_click_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append running counts and the previous-click gap, as of arrival, to ``history/``.

    Part files from a parallel write can finish in any order, so each batch reads all pending files.
    """
    output = storage.output_folder(spark, output_dir)
    history = ClickHistory(spark, f"{output}/history")
    run_micro_batches(_clicks(spark, input_dir, all_waiting=True), output, history.add)
    return history.read()


def _clicks(
    spark: SparkSession, input_dir: str, all_waiting: bool = False
) -> DataFrame:
    click_stream = stream_table(spark, input_dir, "train_clicks", all_waiting)
    return with_time_fields(with_split(click_stream, "train"))
