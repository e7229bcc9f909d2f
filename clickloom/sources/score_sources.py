"""Load model scores from prediction files, score tables and other jobs' output folders."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from clickloom import storage
from clickloom.functions.constants import collect_catalogue
from clickloom.operators.scores import model_names
from clickloom.sources.lines import read_lines
from clickloom.sources.score_files import (
    SCORE_FOLDERS,
    align_keyless_scores,
    detect_keyed_files,
    load_keyed_scores,
    read_written_scores,
)
from clickloom.sources.tables import SCHEMAS, read_optional, read_table

PATH_COLUMNS = {"valid": "val_path", "test": "test_path"}
SCORE_TABLES = "score tables"


@dataclass(frozen=True)
class GatheredScores:
    """Scores for all models as (split, click_id, model, score), with each model's source.

    ``delivered`` models have scores for every split from outside the score tables. ``chosen`` adds
    the other active models, and ``left_out`` lists models excluded for covering only some splits.
    """

    scores: DataFrame
    delivered: Mapping[str, str]
    chosen: Mapping[str, str]
    left_out: Sequence[str]
    refusals: Mapping[str, DataFrame]

    def write_refusals(self, output_dir: str) -> None:
        """Write rejected lines to ``quarantine/`` and list rejected files in ``refused_files/``."""
        for folder, df in self.refusals.items():
            storage.write_table(df, f"{output_dir}/{folder}")


def gather_scores(
    spark: SparkSession,
    input_dir: str,
    splits: Sequence[str],
    csv_dir: str | None = None,
    sources: Sequence[str] = (),
) -> GatheredScores:
    """Load the files listed in ``base_models`` and extra ``sources``, overriding the score tables.

    Catalog files are read from ``csv_dir`` if given, otherwise from ``score_lines``. All of these
    tables are optional. Each source has the form ``[model=]path``, where the model name defaults
    to the last path component. A source overrides that model's catalog files and can be:

    * the output folder of a training or scoring job;
    * the output folder of a job that loaded score files, which supplies its own model names;
    * a plain or gzip CSV file of test scores, or ``validation file,test file``.

    Validation files are joined on click_id if they have one, and by position otherwise.
    """
    catalog = collect_catalogue(read_optional(spark, input_dir, "base_models"))
    files = {s: {row.model: row[PATH_COLUMNS[s]] for row in catalog} for s in splits}
    if csv_dir:
        lines = read_lines(spark, csv_dir)
    else:
        lines = read_optional(spark, input_dir, "score_lines")
    source_paths, stored_dfs = {}, []

    for source in sources:
        model, path = _parse_source(source)
        if stored_scores := _read_stored_scores(spark, model, path):
            for split in set(splits) & set(stored_scores):
                stored_dfs.append(_with_split(stored_scores[split], split))
                for name in model_names(stored_scores[split]):
                    source_paths[name], files[split][name] = path, None
            continue
        split_paths = dict(zip(("test", "valid"), reversed(path.split(","))))
        for split in splits:
            files[split][model] = split_paths.get(split)
            if split in split_paths:
                source_lines = read_lines(spark, split_paths[split]).withColumn(
                    "file_name", lit(split_paths[split])
                )
                lines = lines.unionByName(source_lines)

    parsed_dfs, rejections = _parse_score_files(spark, input_dir, lines, files)
    external_scores = storage.stage(reduce(DataFrame.union, [*stored_dfs, *parsed_dfs]))
    split_counts = dict(
        collect_catalogue(external_scores.groupBy("model").agg(count_distinct("split")))
    )

    def get_source(model: str) -> str:
        return source_paths.get(model) or ",".join(
            files[split][model] for split in splits
        )

    complete_models = {
        model: get_source(model)
        for model, count in split_counts.items()
        if count == len(splits)
    }
    selected_models = {
        row.model: SCORE_TABLES for row in catalog if row.active
    } | complete_models
    has_all_splits = col("model").isin(*complete_models)
    tables = [
        _with_split(read_optional(spark, input_dir, f"{s}_scores"), s) for s in splits
    ]
    scores = external_scores.filter(has_all_splits).union(
        reduce(DataFrame.union, tables).filter(~has_all_splits)
    )
    return GatheredScores(
        scores,
        complete_models,
        selected_models,
        sorted(split_counts.keys() - selected_models),
        rejections,
    )


def _parse_source(source: str) -> tuple[str, str]:
    model, separator, path = source.partition("=")
    if separator and "/" not in model:
        return model, path.rstrip("/")
    return source.rstrip("/").rpartition("/")[2], source.rstrip("/")


def _with_split(scores: DataFrame, split: str) -> DataFrame:
    return scores.select(lit(split).alias("split"), "click_id", "model", "score")


def _read_stored_scores(
    spark: SparkSession, model: str, path: str
) -> dict[str, DataFrame]:
    """Read scores by split from a job's output folder. Return an empty dict for any other path."""
    if storage.exists(spark, f"{path}/scores"):
        split = "valid" if storage.exists(spark, f"{path}/refused_files") else "test"
        reader = spark.read.schema(SCHEMAS[f"{split}_scores"])
        return {split: reader.parquet(f"{path}/scores", recursiveFileLookup=True)}
    return {
        split: read_written_scores(spark, f"{path}/{folder}").withColumn(
            "model", lit(model)
        )
        for split, folder in SCORE_FOLDERS.items()
        if storage.is_complete(spark, f"{path}/{folder}")
    }


def _parse_score_files(
    spark: SparkSession,
    input_dir: str,
    lines: DataFrame,
    files: Mapping[str, Mapping[str, str]],
) -> tuple[list[DataFrame], dict[str, DataFrame]]:
    """Parse each split's files. Return the scores, and the rejections keyed by output folder."""
    score_dfs, rejected_lines, rejections = [], [], {}
    for split, split_files in files.items():
        model_files = {
            model: name for model, name in split_files.items() if name is not None
        }
        keyed_files = (
            detect_keyed_files(lines, model_files) if split == "valid" else model_files
        )
        scores, rejected = load_keyed_scores(lines, keyed_files)
        score_dfs.append(_with_split(scores, split))
        rejected_lines.append(rejected)
        if split == "valid":
            keyless_files = {
                model: name
                for model, name in model_files.items()
                if model not in keyed_files
            }
            clicks = read_table(spark, input_dir, "valid_clicks")
            scores, rejections["refused_files"] = align_keyless_scores(
                lines, keyless_files, clicks
            )
            score_dfs.append(_with_split(scores, split))
    return score_dfs, rejections | {
        "quarantine": reduce(DataFrame.union, rejected_lines)
    }
