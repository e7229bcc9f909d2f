"""Build a training mix: quality filtering, exact and near dedup, decontamination, source mixing.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the ``labels`` and ``benchmark``
tables, and processes the full output of the previous stage. All but the last preserve their input
columns, including extra ones. Every stage reads full texts and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from clickloom import storage
from clickloom.functions.keys import unique_column_name
from clickloom.llm import queries
from clickloom.llm.decontamination import decontaminate
from clickloom.llm.exact_dedup import drop_exact_duplicates
from clickloom.llm.near_dedup import drop_near_duplicates
from clickloom.llm.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the quality classifier scores below 0.3.

    Null and empty texts get the intercept-only score, and duplicate rows are kept or dropped
    together. If no document has a label, all rows are kept.
    """
    score_col = unique_column_name(docs, "score")
    model = queries.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        model.score(docs, score_col)
        .filter(col(score_col) >= queries.MIN_QUALITY)
        .drop(score_col)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest ID.

    Null, empty and blank texts form one group, and duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (five-word shingles, 0.8 similarity).

    Rows with no words or a null ID are kept. Rows that share an ID are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap, and remove matching passages from the rest.

    Rows are evaluated independently, so null IDs, null texts and duplicates are not special cases.
    """
    return _update_char_counts(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as document chunks, to be read in (slot, slot_offset) order.

    Texts with no words produce no chunks, null is a separate source, and duplicate rows count once.
    """
    return _update_char_counts(queries.plan_weighted_mix(docs).texts(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", remove_benchmarks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next to read.

    Pass the ``output_dir`` of an interrupted run on the same input to resume after the last
    completed stage.
    """
    output = storage.output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        if not storage.is_complete(spark, stage_dir):
            with storage.short_lived_stages():
                storage.write_table(stage(spark, docs, sf_dir), stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))
