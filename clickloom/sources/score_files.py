"""The exchange format for scores: CSV with the header ``click_id,is_attributed``.

Outside models also deliver validation scores without ids, one per line in click_id order.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    format_string,
    get,
    lit,
    size,
    when,
)

from clickloom import storage
from clickloom.functions.constants import create_small_df
from clickloom.functions.parsing import probability, strip, parse_unsigned_int
from clickloom.operators.lookups import left_join_lookup
from clickloom.operators.ranking import with_position
from clickloom.operators.slices import repartition_by_size
from clickloom.sources.tables import CLICK_KEY, LABEL, filter_splits

DECIMALS = 8

# Output subfolder for each split's scores in a training or scoring job.
SCORE_FOLDERS = {"valid": "valid_scores", "test": "submission"}


def write_scores(
    scores: DataFrame,
    folder: str,
    score_col: str = "score",
    *,
    decimals: int | None = DECIMALS,
    gzip: bool = True,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Write scores in the exchange format, overwriting existing output. Nulls become empty fields.

    ``decimals=None`` keeps full precision. ``single_file`` writes each output folder from a single
    task, so use it only when the consumer requires one file.
    """
    value = col(score_col)
    if decimals is not None:
        value = when(value.isNotNull(), format_string(f"%.{decimals}f", value))
    df = scores.select("click_id", value.alias(LABEL), *partition_by)
    if single_file:
        df = df.repartition(*partition_by) if partition_by else df.repartition(1)
        df = df.sortWithinPartitions(*partition_by, "click_id")
    writer = df.write.options(**storage.WRITE_OPTIONS).partitionBy(*partition_by)
    writer.csv(
        folder, mode="overwrite", header=True, compression="gzip" if gzip else "none"
    )


def submit(
    df: DataFrame,
    output_dir: str | None,
    *,
    decimals: int | None = DECIMALS,
    gzip: bool = True,
) -> DataFrame:
    """Materialize ``df``, write its ``is_attributed`` scores to ``submission/``, and return it."""
    df = storage.stage(df)
    folder = f"{storage.output_folder(df.sparkSession, output_dir)}/submission"
    write_scores(df, folder, LABEL, decimals=decimals, gzip=gzip)
    return df


def write_split_scores(
    scored_df: DataFrame, output_dir: str, decimals: int | None
) -> DataFrame:
    """Materialize and return (split, click_id, score), writing each split to its own folder."""
    scores = storage.stage(scored_df.select(*CLICK_KEY, "score"))
    for split, folder in SCORE_FOLDERS.items():
        write_scores(
            filter_splits(scores, split), f"{output_dir}/{folder}", decimals=decimals
        )
    return scores


def read_written_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read (click_id, score) from files written by :func:`write_scores`."""
    df = spark.read.csv(
        folder, f"click_id bigint, {LABEL} double", header=True, mode="FAILFAST"
    )
    return df.withColumnRenamed(LABEL, "score")


def load_keyed_scores(
    lines: DataFrame, files: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Parse ``click_id,score`` lines from ``files``, a mapping of model to file name.

    Returns (model, click_id, score) and the rejected lines. An unparseable score becomes null.
    Lines for the same model and click are deduplicated if their scores match, and are all rejected
    if they conflict.
    """
    fields = F.split("line", ",")
    parsed = (
        _score_lines(lines, files)
        .withColumn(
            "click_id",
            when(size(fields) == 2, parse_unsigned_int(strip(get(fields, 0)))),
        )
        .withColumn("score", probability(strip(get(fields, 1))))
    )
    accepted = parsed.filter(col("click_id").isNotNull())
    null_safe_score = coalesce("score", lit(-1.0))
    scores_match = (F.min(null_safe_score) == F.max(null_safe_score)).alias("agreed")
    keys = ["model", "click_id"]
    repartitioned = repartition_by_size(
        accepted, lines_by_model(lines, files).count(), *keys
    )
    deduplicated = storage.stage(
        repartitioned.groupBy(*keys).agg(F.max("score").alias("score"), scores_match)
    )

    conflict_keys = deduplicated.filter(~col("agreed")).select(
        *keys, lit("conflict").alias("status")
    )
    conflicting = left_join_lookup(accepted, conflict_keys, keys).filter(
        col("status").isNotNull()
    )
    malformed = parsed.filter(col("click_id").isNull()).withColumn(
        "status", lit("bad_line")
    )
    rejected = conflicting.unionByName(malformed)
    return (
        deduplicated.filter("agreed").drop("agreed"),
        rejected.select("model", "file_name", "line_no", "status", "click_id", "line"),
    )


def align_keyless_scores(
    lines: DataFrame, files: Mapping[str, str], clicks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Join each model's scores to clicks by position, with clicks ordered by click_id.

    Returns (model, click_id, score, is_attributed) and the rejected files. A file with the wrong
    line count is rejected entirely, since there is no way to tell where the misalignment starts.
    """
    expected_count = clicks.count()
    line_counts = Counter(
        dict(_score_lines(lines, files).groupBy("model").count().collect())
    )
    accepted_files = {
        model: name
        for model, name in files.items()
        if line_counts[model] == expected_count
    }
    rejected_files = create_small_df(
        lines.sparkSession,
        [
            (model, files[model], line_counts[model], expected_count)
            for model in files
            if model not in accepted_files
        ],
        "model string, file_name string, found_lines bigint, expected_lines bigint",
    )
    scores = _score_lines(lines, accepted_files).select(
        "model", "line_no", probability(strip(col("line"))).alias("score")
    )
    aligned = with_position(scores, ["line_no"], ["model"]).join(
        with_position(clicks.select("click_id", LABEL), ["click_id"]), "row_pos"
    )
    return aligned.select("model", "click_id", "score", LABEL), rejected_files


def detect_keyed_files(lines: DataFrame, files: Mapping[str, str]) -> dict[str, str]:
    """Return the ``files`` in which most score lines have two fields and start with an ID."""
    has_id = col("line").rlike(r"\A[ \r]*[0-9]+[ \r]*,[^,]*\z").cast("int")
    keyed_ratios = (
        _score_lines(lines, files).groupBy("model").agg(avg(has_id)).collect()
    )
    return {model: files[model] for model, ratio in sorted(keyed_ratios) if ratio > 0.5}


def lines_by_model(lines: DataFrame, files: Mapping[str, str]) -> DataFrame:
    """Return the lines of each model's file with a ``model`` column. Models may share a file."""
    catalog = create_small_df(
        lines.sparkSession, files.items(), "model string, file_name string"
    )
    model_lines = lines.filter(col("file_name").isin(*files.values()))
    return model_lines.join(broadcast(catalog), "file_name")


def _score_lines(lines: DataFrame, files: Mapping[str, str]) -> DataFrame:
    """Filter out null lines, blank lines and headers, which can repeat in concatenated files."""
    line = col("line")
    return lines_by_model(lines, files).filter(
        (strip(line) != "") & ~line.contains(LABEL)
    )
