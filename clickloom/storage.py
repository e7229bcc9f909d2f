"""Path, staging and checkpoint utilities for the cluster's shared file system."""

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from urllib.parse import quote

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, xxhash64

from clickloom.functions.keys import quoted
from clickloom.session import parallel_map

# Restarts rely on the _SUCCESS marker, and a rerun must overwrite all partitions of its table.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}

_staged_in_scope: ContextVar[list | None] = ContextVar("staged_in_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a folder that lasts until it exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="clickloom-")
        file_system, path = _get_fs_and_path(spark, temp_dir)
        file_system.deleteOnExit(path)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared root."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{shared_root(spark)}/output-{uuid.uuid4().hex}"


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a staging table under the shared root and read it back.

    This truncates the lineage in a way that survives executor loss, and allows column pruning on
    later reads. Each call creates a uniquely named folder, which is deleted when the application
    exits, or earlier inside :func:`short_lived_stages`.
    """
    spark = rows.sparkSession
    folder = f"{shared_root(spark)}/stage-{uuid.uuid4().hex}"
    staged_df = write_table(rows, folder, *partition_by, mode="errorifexists")
    file_system, path = _get_fs_and_path(spark, folder)
    if (staged_paths := _staged_in_scope.get()) is None:
        file_system.deleteOnExit(path)
    else:
        staged_paths.append((file_system, path))
    return staged_df


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """On exit, delete the block's :func:`stage` folders so they do not accumulate in loops.

    Also works as a decorator. DataFrames that read those folders must not be used afterwards.
    """
    staged_paths = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for file_system, path in staged_paths:
            file_system.delete(path, True)


def keeps_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to stage its result and delete its intermediate staging tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with short_lived_stages():
            return caller_context.run(stage, build(*args, **kwargs))

    return wrapper


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a reliable checkpoint of ``rows`` and delete its files on exit.

    Unlike :func:`stage`, this preserves partitioning and row order within partitions. Spark ML
    estimators fitted inside the block also checkpoint under the shared root.
    """
    spark = rows.sparkSession
    _ensure_checkpoint_dir(spark)
    checkpointed_df = rows.checkpoint()
    try:
        yield checkpointed_df
    finally:
        file_system, path = _get_fs_and_path(
            spark, checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        file_system.delete(path, True)


@contextmanager
def checkpointed_rdd(spark: SparkSession, items: RDD) -> Iterator[None]:
    """Eagerly checkpoint a new, cached RDD to truncate its lineage. Delete the files on exit."""
    _ensure_checkpoint_dir(spark)
    items.checkpoint()
    items.count()
    try:
        yield
    finally:
        file_system, path = _get_fs_and_path(spark, items.getCheckpointFile())
        file_system.delete(path, True)


def write_table(
    rows: DataFrame, folder: str, *partition_by: str, mode: str = "overwrite"
) -> DataFrame:
    """Write ``rows`` as a Parquet table, overwriting by default, and read it back."""
    rows.write.options(**WRITE_OPTIONS).partitionBy(*partition_by).parquet(
        folder, mode=mode
    )
    stored_df = rows.sparkSession.read.schema(rows.schema.toNullable()).parquet(folder)
    return stored_df.select(*map(quoted, rows.columns)) if partition_by else stored_df


def write_json(spark: SparkSession, document: dict, folder: str) -> None:
    """Write a small report or model metadata as a single JSON document."""
    json_df = spark.range(1, numPartitions=1).select(lit(json.dumps(document)))
    json_df.write.options(**WRITE_OPTIONS).mode("overwrite").text(folder)


def read_json(spark: SparkSession, folder: str) -> dict:
    """Read a document written by :func:`write_json`."""
    return json.loads(spark.read.text(folder).first().value)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders that have a ``_SUCCESS`` marker."""
    return [
        marker.split("/")[-2] for marker in glob_paths(spark, f"{folder}/*/_SUCCESS")
    ]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename the part files in ``folder`` to use a suffix that Spark's writers do not support."""

    def rename_part_file(part_file: str) -> None:
        file_system, path = _get_fs_and_path(spark, part_file)
        if not file_system.rename(
            path, _get_fs_and_path(spark, part_file.removesuffix(old) + new)[1]
        ):
            raise OSError(f"could not rename {part_file}")

    parallel_map(spark, rename_part_file, glob_paths(spark, f"{folder}/part-*{old}"))


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of ``location``, without scheme or host."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toUri().getPath()


def sanitize_folder_name(text: str) -> str:
    """Percent-encode ``text`` so that file systems and Spark's glob patterns treat it literally."""
    return quote(text, safe="")


def fingerprint(rows: DataFrame) -> str:
    """Return a hash of a table's content that is independent of row order and file layout."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    row_count, hash_sum = rows.agg(
        count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    ).first()
    return hashlib.sha256(f"{rows.dtypes} {row_count} {hash_sum}".encode()).hexdigest()[
        :16
    ]


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
