"""Run a stream over all available data, checkpointing so that the next run resumes from there.

If ``spark.clickloom.pollInterval`` is set, the stream instead polls for new data until stopped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.session import DEFAULT_SETTINGS, STATE_STORE_SETTING
from clickloom.sources.batch_table import BatchTable

POLL_INTERVAL_SETTING = "spark.clickloom.pollInterval"

BatchHandler = Callable[[str, DataFrame], None]


def run_micro_batches(
    stream: DataFrame, output_dir: str, handler: BatchHandler, mode: str = "append"
) -> None:
    """Call ``handler(batch_id, df)`` per micro-batch, checkpointing to ``output_dir/checkpoint``.

    On restart, Spark replays the unfinished batch with the same ID and rows. A handler that skips
    previously processed IDs therefore processes every row exactly once.
    """
    interval = stream.sparkSession.conf.get(POLL_INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")
    batch_writer = writer.outputMode(mode).foreachBatch(
        lambda df, batch_id: handler(str(batch_id), df)
    )
    batch_writer.trigger(**trigger).start().awaitTermination()


def stateful_session(spark: SparkSession) -> SparkSession:
    """Return a session for streaming aggregations, which retain all state to accept late clicks.

    Returns the caller's session if it configures a state store. Otherwise, returns a clone that
    keeps state in RocksDB rather than on the heap, leaving the caller's settings unchanged.
    """
    if spark.conf.get(STATE_STORE_SETTING, None):
        return spark
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(STATE_STORE_SETTING, DEFAULT_SETTINGS[STATE_STORE_SETTING])
    return session


def upsert_stream_aggregate(
    spark: SparkSession,
    stream: DataFrame,
    output_dir: str,
    name: str,
    keys: Sequence[str],
) -> DataFrame:
    """Upsert a streaming aggregation's updates into a table, and return the table's contents."""
    table = BatchTable(
        spark, f"{output_dir}/{name}", stream.schema.toNullable().toDDL(), keys, keys
    )

    def upsert_batch(batch_id: str, updates: DataFrame) -> None:
        if table.has(batch_id):
            # State only advances when the batch is computed, so run replays through the noop sink.
            updates.write.format("noop").mode("append").save()
        else:
            table.write(batch_id, updates)

    run_micro_batches(stream, output_dir, upsert_batch, "update")
    return table.read()
