"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

import gc
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLEL_JOBS_SETTING = "spark.clickloom.parallelJobs"
PARALLEL_JOBS = 8

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A stage with many windows generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state is large and changes little per batch, so checkpoint only the changelog.
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Recording the Python call site of every Column dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Jobs also accept any existing session."""
    builder = SparkSession.builder.appName("clickloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def parallel_map(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Map ``func`` over ``items`` in a thread pool, so short Spark stages saturate the cluster."""
    max_workers = int(spark.conf.get(PARALLEL_JOBS_SETTING, str(PARALLEL_JOBS)))
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def release_shuffles(spark: SparkSession) -> None:
    """Force GC so Spark deletes unreferenced shuffle files ahead of its 30-minute periodic GC."""
    gc.collect()
    spark._jvm.System.gc()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)
