"""Jobs that ingest raw CSV files and export score files.

Input lines come from the ``click_lines`` and ``score_lines`` tables, or from the plain or gzip
files under ``csv_dir``. Invalid records are written to ``quarantine/`` with the rejection reason.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    url_decode,
    url_encode,
    when,
)

from clickloom import storage
from clickloom.operators.ranking import with_position
from clickloom.operators.scores import model_names
from clickloom.session import parallel_map
from clickloom.sources.batch_table import BatchTable
from clickloom.sources.catalogues import model_files
from clickloom.sources.click_files import (
    LOG_COLUMNS,
    SOURCE_LINE,
    get_latest_versions,
    parse_click_lines,
    get_rejected_lines,
)
from clickloom.sources.lines import read_lines
from clickloom.sources.score_files import (
    align_keyless_scores,
    lines_by_model,
    load_keyed_scores,
    write_scores,
)
from clickloom.sources.tables import (
    CLICK_FIELDS,
    CLICK_KEY,
    LABEL,
    LABELLED_SPLITS,
    SCHEMAS,
    read_clicks,
    read_scores,
    read_table,
)


def ingest_click_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Parse click files by header name and write valid rows to the typed table ``clicks/``."""
    output_path = storage.output_folder(spark, output_dir)
    parsed_df = storage.stage(
        parse_click_lines(_load_lines(spark, input_dir, "click_lines", csv_dir))
    )
    accepted_df = parsed_df.filter(col("status") == "ok").drop("line", "status")
    storage.write_table(accepted_df, f"{output_path}/clicks")
    storage.write_table(get_rejected_lines(parsed_df), f"{output_path}/quarantine")
    return parsed_df.drop("line")


def merge_click_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert new, re-sent and corrected clicks into ``test_clicks/``, a stored copy of the input.

    Each click records its source line, and the version with the greatest (file_name, line_no) is
    kept, so the merge is idempotent and independent of load order. ``action`` marks each stored
    click as inserted, updated or unchanged relative to the input table.
    """
    output_path = storage.output_folder(spark, output_dir)
    original_df = read_table(spark, input_dir, "test_clicks")
    schema = f"{SCHEMAS['test_clicks']}, file_name string, line_no bigint"
    table = BatchTable(
        spark, f"{output_path}/test_clicks", schema, ["click_id"], newest_by=SOURCE_LINE
    )
    table.write("original", original_df)

    lines = _load_lines(spark, input_dir, "click_lines", csv_dir)
    batch_id = storage.fingerprint(lines)
    if not table.has(batch_id):
        parsed_df = storage.stage(parse_click_lines(lines))
        storage.write_table(
            get_rejected_lines(parsed_df),
            f"{output_path}/quarantine/delivery={batch_id}",
        )
        table.write(batch_id, get_latest_versions(parsed_df))

    fields = struct(*CLICK_FIELDS)
    old_values_df = original_df.select("click_id", fields.alias("old"))
    joined_df = table.read().drop(*SOURCE_LINE).join(old_values_df, "click_id", "left")
    action = (
        when(col("old").isNull(), "inserted")
        .when(fields.eqNullSafe(col("old")), "unchanged")
        .otherwise("updated")
    )
    return joined_df.withColumn("action", action).drop("old")


def prepare_labelled_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut: str | None = None,
) -> DataFrame:
    """Split a directory of labelled CSV logs without IDs into train and validation input tables.

    Clicks get sequential IDs, ordered by file name and line number. Clicks at or after ``cut`` form
    the validation split, which defaults to the latest date. Writes ``train_clicks.parquet`` and
    ``valid_clicks.parquet``, and returns their contents.
    """
    output_path = storage.output_folder(spark, output_dir)
    with storage.short_lived_stages():
        parsed_df = storage.stage(
            parse_click_lines(read_lines(spark, input_dir), LOG_COLUMNS)
        )
        storage.write_table(get_rejected_lines(parsed_df), f"{output_path}/quarantine")
        accepted_df = parsed_df.filter(col("status") == "ok").select(
            *SOURCE_LINE, *LOG_COLUMNS
        )
        cut = (
            cut
            or accepted_df.agg(F.max("click_time").cast("date").cast("string")).first()[
                0
            ]
        )
        numbered_df = with_position(accepted_df, SOURCE_LINE, name="click_id")
        clicks = storage.stage(numbered_df.select("click_id", *LOG_COLUMNS))
        is_validation = col("click_time") >= lit(cut).cast("timestamp_ntz")
        storage.write_table(
            clicks.filter(~is_validation), f"{output_path}/train_clicks.parquet"
        )
        storage.write_table(
            clicks.filter(is_validation), f"{output_path}/valid_clicks.parquet"
        )
    return read_clicks(spark, output_path, LABELLED_SPLITS).select(
        *CLICK_KEY, *LOG_COLUMNS
    )


def ingest_test_score_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the keyed test score files listed in ``base_models``.

    For each model with a file in the input, overwrites that model's directory under ``scores/``.
    """
    output_path = storage.output_folder(spark, output_dir)
    lines = _load_lines(spark, input_dir, "score_lines", csv_dir)
    files = model_files(spark, input_dir, "test_path")
    scores, rejected_df = load_keyed_scores(lines, files)
    storage.write_table(rejected_df, f"{output_path}/quarantine")

    def overwrite_model_scores(model: str) -> None:
        model_scores = scores.filter(col("model") == model)
        storage.write_table(
            model_scores,
            f"{output_path}/scores/of-{storage.sanitize_folder_name(model)}",
        )

    parallel_map(
        spark, overwrite_model_scores, model_names(lines_by_model(lines, files))
    )
    return scores


def align_valid_score_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Attach IDs and labels to the keyless validation score files listed in ``base_models``.

    Writes the scores to ``scores/`` and reports row count mismatches in ``refused_files/``.
    """
    output_path = storage.output_folder(spark, output_dir)
    scores, rejected_df = align_keyless_scores(
        _load_lines(spark, input_dir, "score_lines", csv_dir),
        model_files(spark, input_dir, "val_path"),
        read_table(spark, input_dir, "valid_clicks"),
    )
    storage.write_table(rejected_df, f"{output_path}/refused_files")
    return storage.write_table(scores, f"{output_path}/scores")


def write_score_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export all scores as gzip CSV partitioned by split and model, and return the written rows."""
    scores_path = f"{storage.output_folder(spark, output_dir)}/scores"
    # URL-encode model names so partition paths are ASCII and work on any file system and locale.
    scores = read_scores(spark, input_dir).withColumn("model", url_encode("model"))
    write_scores(
        scores, scores_path, partition_by=["split", "model"], single_file=single_file
    )

    schema = f"click_id bigint, {LABEL} string, split string, model string"
    written_df = spark.read.csv(scores_path, schema, header=True)
    # Spark reads an empty partition value back as null.
    model = coalesce(url_decode("model"), lit("")).alias("model")
    return written_df.select("split", model, "click_id", col(LABEL).alias("score_text"))


def _load_lines(
    spark: SparkSession, input_dir: str, table: str, csv_dir: str | None
) -> DataFrame:
    return (
        read_lines(spark, csv_dir) if csv_dir else read_table(spark, input_dir, table)
    )
