"""Exact deduplication by progressive refinement, using only built-in DataFrame functions.

Texts are duplicates if they are identical after removing ASCII whitespace; null counts as empty.
Documents are grouped by normalised length, then by prefix hash, and only candidates that match on
both are hashed in full. Each group keeps the document with the most characters before
normalisation. Ties are broken by smallest id, nulls last.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from clickloom import storage
from clickloom.functions.keys import unique_column_name
from clickloom.llm.joins import GROUP_SIZE, join_group_members, salted_join
from clickloom.llm.words import WHITE_SPACE
from clickloom.operators.sieve import with_bloom_filter_flag, split_by_bloom_filter

PREFIX_CHARS = 256


def remove_whitespace(text: Column) -> Column:
    """Normalise text for comparison by removing ASCII whitespace. Null becomes an empty string."""
    non_null_text = coalesce(text, lit(""))
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, non_null_text)


def content_digest(text: Column) -> Column:
    """Return the SHA-256 of the normalised text as lowercase hex."""
    return sha2(remove_whitespace(text), 256)


def mark_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Add keep_id, group_size and kept to each (doc_id, text, ...) row, and drop the text column.

    Exactly one row per group is ``kept``, even among identical rows, and ``keep_id`` is its id.
    Ids may be null or duplicated, texts may be any length, and empty input produces empty output.
    """
    default_flags = {
        "keep_id": col("doc_id"),
        GROUP_SIZE: lit(1).cast("long"),
        "kept": lit(True),
    }
    docs = docs.drop(*default_flags)
    temp_names = ("survives", "digest", "rank", "best")
    candidate_col, digest_col, rank_col, min_rank_col = (
        unique_column_name(docs, name) for name in temp_names
    )
    flagged_df = with_bloom_filter_flag(
        docs, _find_duplicate_candidates(docs, prefix_chars), ["doc_id"], candidate_col
    )
    unique_rank = struct(*_dedup_order(), monotonically_increasing_id().alias("row"))
    candidate_exprs = {
        digest_col: unhex(content_digest(col("text"))),
        rank_col: unique_rank,
    }
    hashed_df = flagged_df.withColumns(
        {k: when(col(candidate_col), v) for k, v in candidate_exprs.items()}
    )
    hashed_df = storage.stage(hashed_df.drop("text", candidate_col))

    candidates_df = hashed_df.filter(col(digest_col).isNotNull())
    groups_df = candidates_df.groupBy(digest_col).agg(
        F.min(rank_col).alias(min_rank_col), count("*").alias(GROUP_SIZE)
    )
    marked_df = salted_join(
        candidates_df, storage.stage(groups_df), [digest_col], rank_col
    ).withColumns(
        {
            "keep_id": col(min_rank_col)["doc_id"],
            "kept": col(min_rank_col)["row"] == col(rank_col)["row"],
        }
    )
    unique_df = hashed_df.filter(col(digest_col).isNull()).withColumns(default_flags)
    return unique_df.unionByName(marked_df.drop(min_rank_col)).drop(
        digest_col, rank_col
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Keep one row per duplicate group, with all its columns. See :func:`mark_exact_duplicates`.

    Texts ruled out as duplicate candidates are not shuffled, and each task emits only its
    top-ranked row per group.
    """
    candidates_df, unique_df = split_by_bloom_filter(
        docs, _find_duplicate_candidates(docs, prefix_chars), ["doc_id"]
    )
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy(content_digest(col("text"))).orderBy(
        *_dedup_order(), "text"
    )
    deduped_df = candidates_df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) == 1
    )
    return unique_df.union(deduped_df.drop(rank_col))


@storage.keeps_only_result
def _find_duplicate_candidates(docs: DataFrame, prefix_chars: int) -> DataFrame:
    """Return the ids of rows whose normalised length and prefix hash match another row's."""
    normalised_df = docs.select("doc_id", remove_whitespace(col("text")).alias("text"))
    fingerprints_df = storage.stage(
        normalised_df.select(
            "doc_id",
            octet_length("text").alias("length"),
            xxhash64(substring("text", 1, prefix_chars)).alias("prefix"),
        )
    )
    same_length_df, _ = split_by_bloom_filter(
        fingerprints_df, _find_duplicate_keys(fingerprints_df, ["length"]), ["length"]
    )
    keys = ["length", "prefix"]
    return join_group_members(
        same_length_df, _find_duplicate_keys(same_length_df, keys), keys, "doc_id"
    ).select("doc_id")


def _find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    counts_df = df.groupBy(*keys).agg(count("*").alias(GROUP_SIZE))
    return storage.stage(counts_df.filter(col(GROUP_SIZE) > 1))


def _dedup_order() -> list[Column]:
    """Return sort keys that rank the row to keep first: longest text, then id with nulls last."""
    return [
        (-coalesce(length("text"), lit(0))).alias("shortness"),
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
    ]
