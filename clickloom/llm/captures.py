"""Assemble WARC records into one nested row per capture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from clickloom import storage
from clickloom.llm.joins import salted_join
from clickloom.llm.warc import COMPANION_TYPES
from clickloom.operators.sieve import split_by_bloom_filter

MAIN_TYPES = ("response", "revisit", "resource")

_MAIN_FIELDS = (
    "type",
    "url",
    "date",
    "archive",
    "offset",
    "refers_to",
    "http_head",
    "declared_digest",
    "payload_bytes",
    "payload_digest",
    "payload",
)


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Join the rows from ``warc.read_records`` on their WARC-Concurrent-To identifiers.

    Returns (capture_id, response, requests, metadata, original). ``response`` is the response,
    revisit or resource record, whose id becomes ``capture_id``. ``requests`` and ``metadata`` list
    the records that reference it or that it references, across all archives; metadata includes its
    parsed ``fields``. For a revisit, ``original`` holds the payload size, payload digest and
    metadata of the referenced capture, or is null if that capture is missing.

    An orphaned request or metadata record produces a capture with a null ``response``. Main records
    are deduplicated by id, and duplicate companion records count once. Records with a null id, an
    unsupported type or an error are dropped. Other columns are ignored, and empty input produces
    empty output.
    """
    is_main = col("type").isin(*MAIN_TYPES)
    is_valid = isnotnull("record_id") & (is_main | col("type").isin(*COMPANION_TYPES))
    records_df = records_df.filter(is_valid).select(
        "record_id", "concurrent_to", *_MAIN_FIELDS
    )
    records_df = storage.stage(records_df)
    main_df = records_df.filter(is_main).withColumnRenamed("record_id", "capture_id")
    companions_df = storage.stage(
        _join_companion_records(records_df.filter(~is_main), main_df)
    )

    responses_df = main_df.groupBy("capture_id").agg(
        F.min(struct(*_MAIN_FIELDS)).alias("response")
    )
    captures_df = responses_df.join(
        _resolve_revisits(main_df, companions_df), "capture_id", "left"
    ).join(companions_df, "capture_id", "full")
    array_cols = [
        coalesce(name, array()).alias(name) for name in ("requests", "metadata")
    ]
    return captures_df.select("capture_id", "response", *array_cols, "original")


def get_metadata_field(metadata: Column | str, name: str) -> Column:
    """Return a field's first value in a capture's metadata records. ``name`` must be lowercase."""
    fields = flatten(transform(metadata, lambda record: record["fields"]))
    return get(F.filter(fields, lambda field: lower(field["name"]) == name), 0)["value"]


def _fields(payload_col: str) -> Column:
    def parse_field(line: Column) -> Column:
        parts = split(line, ":", 2)
        return struct(trim(parts[0]).alias("name"), trim(parts[1]).alias("value"))

    text = make_valid_utf8(coalesce(col(payload_col).cast("string"), lit("")))
    lines = split(text, "\r?\n")
    return transform(F.filter(lines, lambda line: line.contains(":")), parse_field)


def _join_companion_records(records_df: DataFrame, main_df: DataFrame) -> DataFrame:
    """Group companion records into (capture_id, requests, metadata).

    Crawlers differ in which record references the other, so both directions are handled.
    """
    main_refs_df = main_df.select(
        explode("concurrent_to").alias("record_id"), "capture_id"
    )
    capture_id = coalesce("capture_id", get("concurrent_to", 0), "record_id").alias(
        "capture_id"
    )

    def collect_records(record_type: str, *columns: Column | str) -> Column:
        record = when(
            col("type") == record_type, struct("record_id", "url", "date", *columns)
        )
        return sort_array(collect_set(record))

    return (
        records_df.join(main_refs_df, "record_id", "left")
        .groupBy(capture_id)
        .agg(
            collect_records("request", "http_head", "payload").alias("requests"),
            collect_records("metadata", _fields("payload").alias("fields")).alias(
                "metadata"
            ),
        )
    )


def _resolve_revisits(main_df: DataFrame, companions_df: DataFrame) -> DataFrame:
    """Return (capture_id, original) for revisit records.

    The join is salted to handle skew, since much of a crawl may revisit the same response.
    """
    revisits = main_df.filter(col("type") == "revisit").groupBy("capture_id")
    revisits = storage.stage(
        revisits.agg(F.min("refers_to").alias("refers_to")).dropna()
    )

    def prefilter_referenced(df: DataFrame) -> DataFrame:
        return split_by_bloom_filter(
            df.withColumnRenamed("capture_id", "refers_to"), revisits, ["refers_to"]
        )[0]

    payload_info_df = prefilter_referenced(
        main_df.select("capture_id", "payload_bytes", "payload_digest")
    )
    targets_df = payload_info_df.dropDuplicates(["refers_to"]).join(
        prefilter_referenced(companions_df), "refers_to", "left"
    )
    original = struct("payload_bytes", "payload_digest", "metadata").alias("original")
    resolved_df = salted_join(revisits, targets_df, ["refers_to"], "capture_id")
    return resolved_df.select("capture_id", original)
