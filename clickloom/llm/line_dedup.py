"""Line-level deduplication using an exact set-similarity join.

Each line is treated as a set of words, split on ASCII whitespace with A-Z lower-cased. A line is
removed if its Jaccard similarity to any earlier line in the corpus, ordered by doc_id and then by
position, is at least the threshold.

Identical sets are deduplicated first. Each remaining set is sorted rarest word first, so similar
sets must share a word in their short prefixes (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). Length, position and parity filters prune nearly all candidate pairs,
and the rest are verified on their actual words. One earlier match is enough, so lines are compared
with a few of the earliest ones first, which keeps the cost linear for large groups of similar lines.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clickloom import storage
from clickloom.functions.keys import unique_column_name
from clickloom.llm.frames import clean_up_shuffle_files, with_struct_fields
from clickloom.llm.joins import GROUP_SIZE, salted_join, anti_join
from clickloom.llm.line_sets import (
    find_candidate_entries,
    count_words,
    build_set_signatures,
    may_match,
    word_set_overlap,
)
from clickloom.operators.sieve import split_by_bloom_filter

THRESHOLD = Fraction(4, 5)

# Number of earliest lines per token to compare against in each pass. The last pass uses all.
ATTEMPTS = (2, 32, None)

_LINE_KEY_COLUMNS = ["doc_id", "version", "line_no"]
_SET_KEY_COLUMNS = ["fingerprint", "size", "even", "odd"]


@storage.keeps_only_result
def find_repeated_lines(docs: DataFrame, threshold: Fraction = THRESHOLD) -> DataFrame:
    """Return (line, match, similarity) for each line of (doc_id, text) with an earlier match.

    ``line`` and ``match`` are structs of doc_id, ``version`` (a hash of the text) and a zero-based
    ``line_no``. A match may itself be a duplicate. Lines are split on line feeds.
    """
    texts_df = docs.select("doc_id", _version_hash(), "text").dropna()
    sets_df = build_set_signatures(texts_df, count_words(texts_df), threshold)
    sets_df = storage.stage(sets_df.withColumn("set_id", monotonically_increasing_id()))
    sets_df = sets_df.withColumn("place", struct(*_LINE_KEY_COLUMNS)).drop(
        *_LINE_KEY_COLUMNS
    )
    duplicates_df = _find_duplicate_lines(sets_df)

    num_prefix_tokens = sets_df.agg(F.sum(size("prefix"))).first()[0] or 0
    entries_df = find_candidate_entries(
        anti_join(sets_df, duplicates_df, ["set_id"]), num_prefix_tokens, threshold
    )
    entries_df = storage.stage(entries_df)
    clean_up_shuffle_files(docs.sparkSession)
    near_duplicate_dfs = _find_similar_sets(texts_df, sets_df, entries_df, threshold)
    return reduce(DataFrame.union, near_duplicate_dfs, duplicates_df).drop("set_id")


def deduplicate_lines(docs: DataFrame, threshold: Fraction = THRESHOLD) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and add ``n_lines`` and ``removed``.

    ``n_lines`` is the original line count. ``removed`` lists each removed line's number, the doc_id
    and line number of an earlier match, and their similarity.

    Blank lines are always kept, so a null or empty text is unchanged. A text with every line
    removed becomes empty. Lines are compared in full, whatever their length. Rows with a null id
    are excluded from matching and pass through unchanged. Duplicate rows count as one and get the
    same result; different texts with the same id are ordered by hash. Empty input stays empty.
    """
    key_col = unique_column_name(docs, "key")
    removals_col = unique_column_name(docs, "found")
    removal = struct(
        "line.line_no",
        col("match.doc_id").alias("match_id"),
        col("match.line_no").alias("match_line_no"),
        "similarity",
    )
    duplicates_df = find_repeated_lines(docs, threshold)
    removals_df = storage.stage(
        duplicates_df.groupBy(struct("line.doc_id", "line.version").alias(key_col)).agg(
            sort_array(collect_set(removal)).alias(removals_col)
        )
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs.withColumn(key_col, struct("doc_id", _version_hash())),
        removals_df,
        [key_col],
    )
    joined_df = candidates_df.join(removals_df, key_col, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )

    lines_col = unique_column_name(docs, "lines")
    retained_line_nos = array_except(
        sequence(lit(0), size(lines_col) - 1), col(removals_col)["line_no"]
    )
    deduplicated_text = array_join(
        transform(retained_line_nos, lambda line_no: col(lines_col)[line_no]), "\n"
    )
    output_columns = {
        "text": when(isnull(removals_col), col("text")).otherwise(deduplicated_text),
        "n_lines": coalesce(array_size(lines_col), lit(0)),
        "removed": coalesce(removals_col, array()),
    }
    return (
        joined_df.withColumn(lines_col, split("text", "\n"))
        .withColumns(output_columns)
        .drop(key_col, removals_col, lines_col)
    )


def _version_hash() -> Column:
    return xxhash64("text").alias("version")


def _explode_lines(texts_df: DataFrame) -> DataFrame:
    """Return (place, text) per line, where ``place`` is a line key that sorts in corpus order."""
    lines = posexplode(split("text", "\n")).alias("line_no", "text")
    return texts_df.select("doc_id", "version", lines).select(
        struct(*_LINE_KEY_COLUMNS).alias("place"), "text"
    )


def _find_duplicate_lines(sets_df: DataFrame) -> DataFrame:
    """Return (set_id, line, match, similarity) for all but the first line with each word set."""
    counts_df = sets_df.groupBy("fingerprint").agg(count("*").alias(GROUP_SIZE))
    duplicate_keys_df = storage.stage(counts_df.filter(col(GROUP_SIZE) > 1))
    lines_df = split_by_bloom_filter(
        sets_df.drop("prefix"), duplicate_keys_df, ["fingerprint"]
    )[0]
    first_lines_df = lines_df.groupBy(*_SET_KEY_COLUMNS).agg(
        F.min("place").alias("match"), count("*").alias(GROUP_SIZE)
    )
    pairs_df = salted_join(
        lines_df, storage.stage(first_lines_df), _SET_KEY_COLUMNS, "set_id"
    ).filter("place != match")
    return storage.stage(
        pairs_df.selectExpr("set_id", "place AS line", "match", "1D AS similarity")
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({c: f"other_{c}" for c in df.columns if c != "token"})


def _find_similar_sets(
    texts_df: DataFrame, sets_df: DataFrame, entries_df: DataFrame, threshold: Fraction
) -> list[DataFrame]:
    """Return near-duplicates of earlier sets: a (set_id, line, match, similarity) table per pass."""
    line_keys_df = split_by_bloom_filter(
        sets_df.select("set_id", "place"), entries_df, ["set_id"]
    )[0]
    line_keys_df = storage.stage(line_keys_df.withColumn("doc_id", col("place.doc_id")))
    lines_df = split_by_bloom_filter(
        _explode_lines(split_by_bloom_filter(texts_df, line_keys_df, ["doc_id"])[0]),
        line_keys_df,
        ["place"],
    )[0]
    set_texts_df = storage.stage(
        lines_df.join(line_keys_df.drop("doc_id"), "place").distinct()
    )

    sides = [
        {c: col(side + c).cast("long") for c in ("size", "rest")}
        for side in ("", "other_")
    ]
    hamming_distance = expr(
        "bigint(bit_count(even ^ other_even) + bit_count(odd ^ other_odd))"
    )
    is_candidate = may_match(*sides, hamming_distance, threshold) & expr(
        "other_place < place"
    )
    line_rank = row_number().over(Window.partitionBy("token").orderBy("place", "rest"))

    pending_df = entries_df = storage.stage(
        entries_df.join(line_keys_df.drop("doc_id"), "set_id")
    )
    sizes_df = storage.stage(
        entries_df.groupBy("token").agg(count("*").alias(GROUP_SIZE))
    )
    match_dfs = []
    for max_rank in ATTEMPTS:
        candidates_df = entries_df
        if max_rank:
            candidates_df = entries_df.withColumn("rank", line_rank).filter(
                col("rank") <= max_rank
            )
        pairs_df = salted_join(
            pending_df,
            _with_other_prefix(candidates_df),
            ["token"],
            "set_id",
            sizes=sizes_df,
        )
        match_dfs.append(
            _verify_candidate_pairs(
                pairs_df.filter(is_candidate), set_texts_df, threshold
            )
        )

        # The next pass only needs tokens with untried lines, and lines that are still unmatched.
        if (
            not max_rank
            or (sizes_df := sizes_df.filter(col(GROUP_SIZE) > max_rank + 1)).isEmpty()
        ):
            break
        entries_df, pending_df = (
            split_by_bloom_filter(df, sizes_df, ["token"])[0]
            for df in (entries_df, pending_df)
        )
        pending_df = storage.stage(
            pending_df.join(match_dfs[-1], "set_id", "left_anti")
        )
    return match_dfs


def _verify_candidate_pairs(
    pairs_df: DataFrame, set_texts_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each set's earliest candidate whose exact Jaccard similarity meets the threshold."""
    pairs_df = storage.stage(pairs_df.select("set_id", "other_set_id").distinct())
    joined_df = salted_join(
        pairs_df, _with_other_prefix(set_texts_df), ["other_set_id"], "set_id"
    )
    overlaps_df = with_struct_fields(
        joined_df.join(set_texts_df, "set_id"), word_set_overlap("text", "other_text")
    )

    intersection_size = col("shared")
    union_size = col("whole")
    matches_df = overlaps_df.filter(
        threshold.denominator * intersection_size >= threshold.numerator * union_size
    )
    match_struct = struct(
        col("other_place").alias("match"),
        (intersection_size / union_size).alias("similarity"),
    )
    earliest_df = matches_df.groupBy("set_id", col("place").alias("line")).agg(
        F.min(match_struct).alias("best")
    )
    return storage.stage(earliest_df.select("set_id", "line", "best.*"))
