"""Read text files as DataFrames of (file_name, line_no, line)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from clickloom import storage
from clickloom.operators.ranking import with_position


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read plain and gzip files, with relative file names and zero-based line numbers.

    Large plain files are read in parallel blocks. Staging materializes each line's position within
    its block so that it stays stable, and the blocks are then ordered by offset.
    """
    raw_df = spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    path = regexp_replace("_metadata.file_path", r"\A[^/:]+:(//[^/]*)?", "")
    decoded_path = url_decode(replace(path, lit("+"), lit("%2B")))
    prefix = storage.absolute_path(spark, input_dir).rstrip("/") + "/"
    lines = storage.stage(
        raw_df.select(
            substr(decoded_path, lit(len(prefix) + 1)).alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
    )
    numbered_df = with_position(
        lines, ["block", "place"], ["file_name"], name="line_no"
    )
    return numbered_df.select("file_name", "line_no", "line")
