"""Detect and remove benchmark contamination with a generalised suffix automaton.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The automaton
built from the benchmark items is broadcast, so documents are scanned without a shuffle.
A benchmark too large for one automaton is sharded, and the corpus is scanned once per shard.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    floor,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from clickloom import storage
from clickloom.functions.keys import quoted, unique_column_name
from clickloom.llm.frames import with_struct_fields
from clickloom.llm.suffix_automaton import SuffixAutomaton
from clickloom.llm.words import ALPHANUMERIC, Words, iter_chunks
from clickloom.operators.ranking import with_running_totals
from clickloom.operators.sieve import split_by_bloom_filter

WINDOW_WORDS = 13
MAX_COVERAGE = Fraction(1, 20)

# In each Python worker, a shard's automaton uses about 100x as much memory as the shard's text.
SHARD_BYTES = 2**21

_SPANS_SCHEMA = "array<struct<start: long, stop: long>>"
_HITS_SCHEMA = (
    f"struct<longest_match: long, items: array<string>, spans: {_SPANS_SCHEMA}>"
)
_OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, longest_match long, items array<string>, spans {_SPANS_SCHEMA}, "
    "clean_text string"
)
_OVERLAP_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "clean_text": pa.string(),
    }
)


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = WINDOW_WORDS,
    max_coverage: Fraction = MAX_COVERAGE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each (doc_id, text, ...) row with its overlap with benchmark items (item_id, text).

    A word is a hit if it is part of a match of at least ``window_size`` words, or of an entire
    shorter item. Adds ``n_words``, ``n_hit``, ``longest_match`` (in words), ``items`` (matching ids
    as sorted strings), ``spans`` (ranges of hits), ``clean_text`` (the text without those spans)
    and ``contaminated`` (true if hits cover at least ``max_coverage`` of the words).

    Each row is evaluated independently and in full, regardless of id or length. Null text has no
    words and stays null. Items without words match nothing, items with a null id are matched but
    not listed, and duplicate ids are listed once. An empty benchmark flags nothing, and empty input
    produces empty output.
    """
    *prior_shards, last_shard = _shard_benchmark(benchmark_df, shard_bytes)
    prior_hits_col = unique_column_name(docs_df, "earlier")
    annotated_df = _with_shard_hits(docs_df, prior_shards, window_size, prior_hits_col)
    prior_hits = col(prior_hits_col)
    overlaps_df = with_struct_fields(
        annotated_df,
        _compute_overlap(
            _broadcast_index(last_shard, window_size), prior_hits["spans"]
        ),
    )

    items = array_union("items", coalesce(prior_hits["items"], array()))
    hit_count = col("n_hit")
    word_count = col("n_words")
    meets_threshold = (
        max_coverage.denominator * hit_count >= max_coverage.numerator * word_count
    )
    return overlaps_df.withColumns(
        {
            "longest_match": greatest("longest_match", prior_hits["longest_match"]),
            "items": sort_array(items),
            "clean_text": coalesce("clean_text", "text"),
            "contaminated": (hit_count > 0) & meets_threshold,
        }
    ).drop(prior_hits_col)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = WINDOW_WORDS,
    max_coverage: Fraction = MAX_COVERAGE,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_overlaps` and remove matched spans from the rest.

    Rows without hits are unchanged, as are all columns other than ``text``.
    """
    packed_df = docs_df.select(
        "doc_id", "text", struct(*map(quoted, docs_df.columns)).alias("row")
    )
    retained_df = find_overlaps(
        packed_df, benchmark_df, window_size, max_coverage
    ).filter(~col("contaminated"))
    cleaned_row = col("row").withField("text", col("clean_text"))
    return retained_df.select(cleaned_row.alias("row")).select("row.*")


def _shard_benchmark(benchmark_df: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more shards of at most ``shard_bytes`` plus one item."""
    items_df = benchmark_df.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    sized_df = items_df.distinct().withColumns(
        {"place": xxhash64("item_id", "text"), "bytes": octet_length("text") + 1}
    )
    total_bytes = sized_df.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= shard_bytes:
        return [sized_df]
    cumulative_df = with_running_totals(
        storage.stage(sized_df), (), ["place"], ["bytes"]
    )
    shard = floor((col("bytes_through") - col("bytes")) / shard_bytes)
    sharded_df = storage.stage(
        cumulative_df.select("item_id", "text", shard.alias("shard"))
    )
    shard_ids = sorted(
        row.shard for row in sharded_df.select("shard").distinct().collect()
    )
    return [sharded_df.filter(col("shard") == shard_id) for shard_id in shard_ids]


def _broadcast_index(shard_df: DataFrame, window_size: int) -> Broadcast:
    """Broadcast a shard's vocabulary, minimum window size and automaton fields."""
    table = shard_df.select("item_id", "text").toArrow()
    words = Words.of(pa.array(table["text"].to_pylist(), pa.string()), ALPHANUMERIC)
    encoded = words.spellings().dictionary_encode()
    item_tokens = np.split(encoded.indices.to_numpy(), words.bounds[1:-1])
    items = [
        (item_id, tokens.tolist())
        for item_id, tokens in zip(table["item_id"].to_pylist(), item_tokens)
    ]
    min_window_size = min(
        [window_size, *(len(tokens) for tokens in item_tokens if len(tokens))]
    )
    fields = vars(SuffixAutomaton.of(items, window_size))
    return shard_df.sparkSession.sparkContext.broadcast(
        (encoded.dictionary, min_window_size, fields)
    )


def _with_shard_hits(
    docs_df: DataFrame, shards: list[DataFrame], window_size: int, output_col: str
) -> DataFrame:
    """Add a struct of hits in the given shards, null if none. Only rows with hits are shuffled."""
    null_hits = lit(None).cast(_HITS_SCHEMA)
    if not shards:
        return docs_df.withColumn(output_col, null_hits)

    key_col = unique_column_name(docs_df, "key")
    keyed_df = docs_df.withColumn(
        key_col, struct("doc_id", xxhash64("text").alias("version"))
    )
    shard_hits = []
    for shard_df in shards:
        index = _broadcast_index(shard_df, window_size)
        overlaps_df = with_struct_fields(
            keyed_df.select(key_col, "text"),
            _compute_overlap(index, null_hits["spans"]),
        )
        overlaps_df = overlaps_df.filter(col("n_hit") > 0).select(
            key_col, "longest_match", "items", "spans"
        )
        shard_hits.append(storage.stage(overlaps_df))
        index.destroy()
    array_aggs = [
        flatten(collect_set(column)).alias(column) for column in ("items", "spans")
    ]
    hits_struct = struct(F.max("longest_match").alias("longest_match"), *array_aggs)
    merged_df = storage.stage(
        reduce(DataFrame.union, shard_hits)
        .groupBy(key_col)
        .agg(hits_struct.alias(output_col))
    )
    candidates_df, unmatched_df = split_by_bloom_filter(keyed_df, merged_df, [key_col])
    return (
        unmatched_df.withColumn(output_col, null_hits)
        .unionByName(candidates_df.join(merged_df, key_col, "left"))
        .drop(key_col)
    )


def _compute_overlap(index: Broadcast, prior_spans: Column) -> Column:
    @arrow_udf(_OVERLAP_SCHEMA)
    def scan(texts: pa.Array, prior_spans_batch: pa.Array) -> pa.Array:
        vocabulary, min_window_size, fields = index.value
        automaton = SuffixAutomaton(**fields)
        prior_spans_iter = iter(prior_spans_batch.to_pylist())
        records = []
        for chunk in iter_chunks(texts):
            words = Words.of(chunk, ALPHANUMERIC)
            tokens = pc.index_in(words.spellings(), vocabulary).fill_null(-1).to_numpy()
            runs = _find_in_vocabulary_runs(words, tokens, min_window_size)
            for doc_idx, spans in zip(range(len(chunk)), prior_spans_iter):
                records.append(
                    _build_overlap_record(
                        words, doc_idx, runs[doc_idx], automaton, spans or []
                    )
                )
        return pa.array(records, _OVERLAP_ARROW_TYPE)

    return scan("text", prior_spans)


def _find_in_vocabulary_runs(
    words: Words, tokens: np.ndarray, min_window_size: int
) -> dict[int, list]:
    """Map each document index to the (word offset, tokens) runs that could contain a match.

    An out-of-vocabulary word resets the automaton to its root, so the runs between such words are
    independent, and runs shorter than ``min_window_size`` can be skipped.
    """
    oov_positions = np.flatnonzero(tokens < 0)
    starts = np.sort(np.concatenate([oov_positions + 1, words.bounds[:-1]]))
    stops = np.sort(np.concatenate([oov_positions, words.bounds[1:]]))
    starts, stops = (
        starts[stops - starts >= min_window_size],
        stops[stops - starts >= min_window_size],
    )
    doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    runs = defaultdict(list)
    for doc_idx, offset, start, stop in np.column_stack(
        [doc_indices, starts - words.bounds[doc_indices], starts, stops]
    ).tolist():
        runs[doc_idx].append((offset, tokens[start:stop].tolist()))
    return runs


def _build_overlap_record(
    words: Words,
    doc_idx: int,
    runs: list,
    automaton: SuffixAutomaton,
    prior_spans: list,
) -> dict:
    """Build the overlap record for one document. ``clean_text`` is null if nothing is removed."""
    windows = [(span["start"], span["stop"]) for span in prior_spans]
    states, longest_match = set(), 0
    for offset, tokens in runs:
        for start, stop, state, match_length in automaton.windows_in(tokens):
            windows.append((offset + start, offset + stop))
            states.add(state)
            longest_match = max(longest_match, match_length)
    spans = list(_merge_intervals(windows))
    return {
        "n_words": words.bounds[doc_idx + 1] - words.bounds[doc_idx],
        "n_hit": sum(stop - start for start, stop in spans),
        "longest_match": longest_match,
        "items": list(
            {item for state in states for item in automaton.items[state]} - {None}
        ),
        "spans": spans,
        "clean_text": _remove_spans(words, doc_idx, spans) if spans else None,
    }


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    span = None
    for start, stop in sorted(intervals):
        if span and start > span[1]:
            yield span
            span = None
        span = (span[0], max(span[1], stop)) if span else (start, stop)
    if span:
        yield span


def _remove_spans(words: Words, doc_idx: int, spans: list[tuple[int, int]]) -> str:
    word_offset, byte_offsets = words.bounds[doc_idx], [words.offsets[doc_idx]]
    for start, stop in spans:
        byte_offsets += [
            words.starts[word_offset + start],
            words.ends[word_offset + stop - 1],
        ]
    byte_offsets.append(words.offsets[doc_idx + 1])
    return b"".join(
        words.content[a:b] for a, b in zip(byte_offsets[::2], byte_offsets[1::2])
    ).decode()
