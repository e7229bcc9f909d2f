"""Input table schemas and the readers that apply them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clickloom import storage
from clickloom.functions.constants import create_small_df
from clickloom.functions.time import time_fields

FILES_PER_BATCH_SETTING = "spark.clickloom.filesPerBatch"

# By default, Spark ignores new files that are over a week older than the newest file it has seen.
MAX_FILE_AGE = "365000d"

TABLE_FORMATS = ("parquet", "csv", "csv.gz")

SPLITS = ("train", "valid", "test")
LABELLED_SPLITS = ("train", "valid")
SCORED_SPLITS = ("valid", "test")

LABEL = "is_attributed"
CODES = ("app", "device", "os", "channel")
CLICK_FIELDS = ("ip", *CODES, "click_time")
CLICK_KEY = ("split", "click_id")
CATEGORY_COLUMNS = (*CODES, "hour", "day", "wday")

# The columns that best identify an individual user of an app.
VISITOR_KEY = ("ip", "app", "device", "os")

# Sort keys that each define a total order over the clicks of all splits.
FILE_ORDER = ("split_rank", "click_id")
TIME_ORDER = ("epoch_seconds", *FILE_ORDER)

_CLICK_SCHEMA = "click_id bigint, ip bigint, app int, device int, os int, channel int, click_time timestamp_ntz"
_SCORE_SCHEMA = "click_id bigint, model string, score double"
_LINE_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "train_clicks": f"{_CLICK_SCHEMA}, {LABEL} int",
    "valid_clicks": f"{_CLICK_SCHEMA}, {LABEL} int",
    "test_clicks": _CLICK_SCHEMA,
    "valid_scores": _SCORE_SCHEMA,
    "test_scores": _SCORE_SCHEMA,
    "prior_submission": "click_id bigint, score double",
    "click_lines": _LINE_SCHEMA,
    "score_lines": _LINE_SCHEMA,
    "base_models": (
        "model string, description string, val_path string, test_path string, "
        "lb_score double, active boolean"
    ),
    "feature_specs": "feature string, op string, group_cols array<string>, value_col string",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, or else ``<name>.csv[.gz]`` with a header, applying its schema."""
    path = _find_table(spark, input_dir, name)
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return read_csv(spark, path, SCHEMAS[name])


def read_optional(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table does not exist."""
    if any(
        storage.exists(spark, f"{input_dir}/{name}.{suffix}")
        for suffix in TABLE_FORMATS
    ):
        return read_table(spark, input_dir, name)
    return create_small_df(spark, [], SCHEMAS[name])


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV, matching columns by header name in any order. A malformed value fails the job."""
    expected_schema = StructType.fromDDL(schema)
    header = spark.read.csv(path, header=True).schema
    if missing := [name for name in expected_schema.names if name not in header.names]:
        raise SchemaError(f"{path} lacks the columns {missing}")
    read_schema = StructType(
        [
            (
                expected_schema[field.name]
                if field.name in expected_schema.names
                else field
            )
            for field in header
        ]
    )
    df = spark.read.csv(
        path, read_schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return df.select(*expected_schema.names)


def check_schema(spark: SparkSession, input_dir: str, name: str) -> None:
    """Raise :class:`SchemaError` unless the stored table has every declared column and type."""
    path = _find_table(spark, input_dir, name)
    is_parquet = path.endswith(".parquet")
    df = (
        spark.read.parquet(path) if is_parquet else read_csv(spark, path, SCHEMAS[name])
    )
    # Time-zone-aware timestamps are stored in UTC, so they read correctly as timestamp_ntz.
    actual_types = {
        c: "timestamp_ntz" if dtype == "timestamp" else dtype for c, dtype in df.dtypes
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}, "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")


def stream_table(
    spark: SparkSession, input_dir: str, name: str, ignore_file_limit: bool = False
) -> DataFrame:
    """Read a Parquet table as a file stream with its declared schema, regardless of file age.

    Each micro-batch reads up to ``spark.clickloom.filesPerBatch`` pending files, oldest first. It
    reads all pending files if that setting is unset or ``ignore_file_limit`` is true.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    files_per_batch = spark.conf.get(FILES_PER_BATCH_SETTING, None)
    if files_per_batch and not ignore_file_limit:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so the path can match either a folder or a single file.
    return reader.parquet(f"{input_dir}/{{{name}.parquet}}")


def with_split(clicks: DataFrame, split: str) -> DataFrame:
    """Add split and split_rank columns, plus a null label column if the clicks are unlabelled."""
    label_cols = [] if LABEL in clicks.columns else [lit(None).cast("int").alias(LABEL)]
    split_cols = lit(split).alias("split"), lit(SPLITS.index(split)).alias("split_rank")
    return clicks.select(*split_cols, "*", *label_cols)


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.filter(col("split").isin(*splits))


def with_time_fields(clicks: DataFrame) -> DataFrame:
    """Add epoch_seconds, day, hour, minute, wday and band."""
    return clicks.withColumns(time_fields(col("click_time")))


def read_clicks(
    spark: SparkSession, input_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read and union the clicks of the given splits, and add time fields."""
    dfs = [
        with_split(read_table(spark, input_dir, f"{split}_clicks"), split)
        for split in splits
    ]
    return with_time_fields(reduce(DataFrame.unionByName, dfs))


def read_scores(
    spark: SparkSession, input_dir: str, splits: Sequence[str] = SCORED_SPLITS
) -> DataFrame:
    """Read and union the given splits' base-model scores as (split, click_id, model, score)."""
    dfs = [
        read_table(spark, input_dir, f"{split}_scores").select(
            lit(split).alias("split"), "*"
        )
        for split in splits
    ]
    return reduce(DataFrame.unionByName, dfs)


def _find_table(spark: SparkSession, input_dir: str, name: str) -> str:
    for suffix in TABLE_FORMATS:
        if storage.exists(spark, path := f"{input_dir}/{name}.{suffix}"):
            return path
    raise FileNotFoundError(f"{input_dir} holds no table {name}")
