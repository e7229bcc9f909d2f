"""Jobs that each apply one corpus operator to a full table in the input directory."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    sha2,
    size,
)

from clickloom import storage
from clickloom.llm import warc
from clickloom.llm.captures import assemble_captures, get_metadata_field
from clickloom.llm.chat import build_participant_samples
from clickloom.llm.decontamination import find_overlaps
from clickloom.llm.exact_dedup import content_digest, mark_exact_duplicates
from clickloom.llm.licenses import scan_licenses
from clickloom.llm.line_dedup import deduplicate_lines
from clickloom.llm.minhash import MinHash
from clickloom.llm.mixing import Mix, MixSettings, plan_mix
from clickloom.llm.near_dedup import find_near_duplicates
from clickloom.llm.quality import QualityModel
from clickloom.llm.tables import read_table
from clickloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from clickloom.operators.ranking import with_position

NEAR_DUPLICATE_THRESHOLD = Fraction(85, 100)
NEAR_DUPLICATE_MINHASH = MinHash(shingle_words=3, bands=44, band_rows=8)

QUALITY_FOLDS = 5
MIN_QUALITY = 0.3

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = MixSettings(budget=1.5, max_epochs=2)

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.85 on 3-word shingles; keep the smallest id."""
    docs = read_table(spark, input_dir, "documents")
    return find_near_duplicates(docs, NEAR_DUPLICATE_THRESHOLD, NEAR_DUPLICATE_MINHASH)


def exact_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and include each document's digest."""
    digest = content_digest(col("text")).alias("text_sha256")
    marked = mark_exact_duplicates(
        read_table(spark, input_dir, "documents").select("doc_id", "text", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def chat_perspectives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render each conversation once per participating role, with that role as the assistant."""
    return build_participant_samples(
        read_table(spark, input_dir, "conversations"), speaker="role"
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping word count and matched items."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def file_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect each source file's licence from its header or the nearest ancestor licence file."""
    return scan_licenses(read_table(spark, input_dir, "files"))


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on rule decisions."""
    classified = classify_urls(read_table(spark, input_dir, "pages"), URL_RULES)
    return classified.drop("url", "html")


def source_mix_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    usage = plan_weighted_mix(read_table(spark, input_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document, and list what was removed."""
    return deduplicate_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the 20% holdout set."""
    docs = read_table(spark, input_dir, "documents")
    scored = train_quality_model(docs, read_table(spark, input_dir, "labels")).score(
        docs
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files in ``archives/``, then read them back and list the captures."""
    archive_dir = f"{storage.output_folder(spark, output_dir)}/archives"
    warc.write_archives(read_table(spark, input_dir, "pages"), archive_dir)
    captures = assemble_captures(warc.read_records(spark, archive_dir, payloads=False))

    def get_page_id(metadata_col: str) -> Column:
        return get_metadata_field(metadata_col, warc.PAGE_ID_FIELD).cast("long")

    def resolve_payload_field(name: str) -> Column:
        return coalesce(f"original.{name}", f"response.{name}").alias(name)

    return captures.select(
        get_page_id("metadata").alias("page_id"),
        resolve_payload_field("payload_bytes"),
        resolve_payload_field("payload_digest"),
        col("response.type").alias("record_type"),
        get_page_id("original.metadata").alias("refers_to"),
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a model on the ``quality`` labels, excluding the 20% holdout set."""
    train_labels = labels.filter(~_is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    return QualityModel.fit(docs, train_labels)


def plan_weighted_mix(docs: DataFrame) -> Mix:
    """Plan a mix with weights 3, 1, 2 assigned round-robin to sources sorted by name, nulls last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    ranked_sources = with_position(
        storage.stage(sources), ["unnamed", "source"], name="place"
    )
    weight = lit(list(SOURCE_WEIGHTS))[col("place") % len(SOURCE_WEIGHTS)]
    return plan_mix(
        docs, ranked_sources.select("source", weight.alias("weight")), MIX_SETTINGS
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % QUALITY_FOLDS == 0
