"""Word counting, sorting, filtering and verification for the line similarity join, using Arrow.

Spark interprets higher-order array functions element by element. Implemented that way, these steps
cost more than the rest of the join combined.
"""

from collections.abc import Iterator, Mapping
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat_ws, posexplode

from clickloom.llm.frames import get_shuffle_partitions
from clickloom.llm.words import Words, to_list_array, iter_chunks, mix64

# Words are counted in a fixed-size hash table and ranked by log frequency. The result is exact for
# any word ordering; a better ordering only reduces the number of candidates.
COUNTERS = 2**18
COUNTERS_PER_ROW = 2**6
LEVELS_PER_DOUBLING = 2

# Each sort key packs the line's index in its chunk, the word's frequency level and the word's hash.
LINES_PER_CHUNK = 2**9
LEVEL_BITS = 7
HASH_BITS = 48

# Entries are filtered in hash buckets (cells) of about this size. Hot words that would overflow a
# cell, and entries with too many candidates, pass through unfiltered.
ENTRIES_PER_CELL = 400_000
CELL_OVERFLOW_WORDS = 2**16
MAX_SCREENED_PARTNERS = 256

ENTRY_SCHEMA = "token int, size int, rest int, set_id long, even long, odd long"
_ENTRY_DTYPE = np.dtype(
    {"names": ENTRY_SCHEMA.split()[::2], "formats": ["i4"] * 3 + ["i8"] * 3}
)


class WordFrequencyLevels(NamedTuple):
    """Each counter's log-frequency level, and the level at which a word would overflow a cell."""

    levels: np.ndarray
    crowding: float


def may_match(one: Mapping, other: Mapping, hamming_distance, threshold: Fraction):
    """Apply length, position and parity filters to entries (arrays or columns) sharing a word.

    ``rest`` counts a set's words from this one onward, which bounds the overlap at a similar pair's
    first shared word. Each word flips one of 128 parity bits, so the Hamming distance is a lower
    bound on the number of differing words.
    """
    numerator, denominator = threshold.as_integer_ratio()
    total_size = one["size"] + other["size"]
    is_candidate = (denominator + numerator) * hamming_distance <= (
        denominator - numerator
    ) * total_size
    for side, opposite in ((one, other), (other, one)):
        is_candidate &= denominator * side["size"] >= numerator * opposite["size"]
        is_candidate &= (denominator + numerator) * side[
            "rest"
        ] >= numerator * total_size
    return is_candidate


def count_words(texts_df: DataFrame) -> WordFrequencyLevels:
    """Count words across all texts in hashed counters and return their frequency levels."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            np.add.at(counts, _counter_indices(Words.of(chunk).hashes()), 1)
        offsets = np.arange(0, COUNTERS + 1, COUNTERS_PER_ROW)
        yield pa.record_batch(
            {"first": offsets[:-1], "counts": to_list_array(counts, offsets)}
        )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "first long, counts array<long>"
    )
    counters_df = (
        partial_counts_df.repartition("first")
        .select("first", posexplode("counts"))
        .filter("col > 0")
    )
    totals_df = counters_df.groupBy("first", "pos").agg(F.sum("col").alias("count"))
    indices, totals = totals_df.selectExpr("first + pos", "count").toArrow().columns
    counts = np.ones(COUNTERS)
    counts[indices.to_numpy()] = totals.to_numpy()
    overflow_level = LEVELS_PER_DOUBLING * np.log2(
        4 * np.median(counts) + CELL_OVERFLOW_WORDS
    )
    return WordFrequencyLevels(
        (LEVELS_PER_DOUBLING * np.log2(counts)).astype(np.uint8), overflow_level
    )


def build_set_signatures(
    texts_df: DataFrame, frequencies: WordFrequencyLevels, threshold: Fraction
) -> DataFrame:
    """Return each non-blank line's line_no and its word set's fingerprint, size, parity and prefix.

    The prefix holds the rarest words, at least one of which any similar set must share. Hot words
    are encoded as negative tokens. Columns other than ``text`` are copied to each line.
    """

    def sign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_lines = pc.split_pattern(batch["text"], "\n")
            lines = doc_lines.flatten()
            doc_indices = pc.list_parent_indices(doc_lines).to_numpy()
            line_no = (
                np.arange(len(lines)) - doc_lines.offsets.to_numpy()[doc_indices]
            ).astype(np.int32)
            line_keys = batch.drop_columns("text").take(doc_indices)
            line_keys = line_keys.append_column("line_no", pa.array(line_no))
            output_batches, offset = [], 0
            while offset < len(lines):
                chunk = next(iter_chunks(lines[offset : offset + LINES_PER_CHUNK]))
                line_indices, signature_columns = _compute_signatures(
                    chunk, frequencies, threshold
                )
                key_columns = dict(
                    zip(
                        line_keys.column_names,
                        line_keys.take(offset + line_indices).columns,
                    )
                )
                output_batches.append(pa.record_batch(key_columns | signature_columns))
                offset += len(chunk)
            if output_batches:
                yield pa.concat_batches(output_batches)

    signature_schema = "line_no int, fingerprint long, size int, even long, odd long, prefix array<int>"
    passthrough_schema = texts_df.drop("text").schema.toNullable().toDDL()
    return texts_df.mapInArrow(
        sign_partition, f"{passthrough_schema}, {signature_schema}"
    )


def find_candidate_entries(
    sets: DataFrame, max_entries: int, threshold: Fraction
) -> DataFrame:
    """Return the prefix entries that may match another set's, out of at most ``max_entries``."""
    num_cells = max(max_entries // ENTRIES_PER_CELL, get_shuffle_partitions(sets))

    def serialize_by_cell(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in map(_build_prefix_entries, batches):
            partition_keys = np.where(
                rows["token"] < 0, rows["even"] ^ rows["set_id"], rows["token"]
            )
            cell_ids = (mix64(partition_keys.view(np.uint64)) % num_cells).astype(
                np.int32
            )
            order = np.argsort(cell_ids)
            unique_cell_ids, starts = np.unique(cell_ids[order], return_index=True)
            payloads = [
                part.tobytes() for part in np.split(rows.take(order), starts)[1:]
            ]
            yield pa.record_batch(
                {"cell": unique_cell_ids, "pack": pa.array(payloads, pa.binary())}
            )

    def filter_cell(cell: pa.Table) -> pa.Table:
        candidates = _filter_candidates(
            np.frombuffer(b"".join(cell["pack"].to_pylist()), _ENTRY_DTYPE), threshold
        )
        return pa.table({name: candidates[name] for name in _ENTRY_DTYPE.names})

    signatures_df = sets.select("set_id", "size", "even", "odd", "prefix")
    serialized_df = signatures_df.mapInArrow(serialize_by_cell, "cell int, pack binary")
    return serialized_df.groupBy("cell").applyInArrow(filter_cell, ENTRY_SCHEMA)


def word_set_overlap(left_col: str, right_col: str) -> Column:
    """Return a struct of two lines' word intersection (``shared``) and union (``whole``) sizes.

    Words are compared as strings, not by hash.
    """

    @arrow_udf("shared long, whole long")
    def compare_pairs(pairs: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_overlaps(chunk) for chunk in iter_chunks(pairs)]
        )

    return compare_pairs(concat_ws("\n", left_col, right_col))


def _compute_overlaps(pairs: pa.Array) -> pa.Array:
    words = Words.of(pc.split_pattern(pairs, "\n").flatten())
    tokens = words.spellings().dictionary_encode().indices.to_numpy()
    pair_indices, side = np.divmod(words.owners(), 2)
    members = _sorted_unique((pair_indices << 32 | tokens) << 1 | side) >> 1
    intersection = members[1:][members[1:] == members[:-1]]
    total_sizes = np.bincount(members >> 32, minlength=len(pairs))
    intersection_sizes = np.bincount(intersection >> 32, minlength=len(pairs))
    return pa.StructArray.from_arrays(
        [intersection_sizes, total_sizes - intersection_sizes], ["shared", "whole"]
    )


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=~keys[:1]) != 0]


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (COUNTERS - 1)


def _compute_signatures(
    lines: pa.Array, frequencies: WordFrequencyLevels, threshold: Fraction
) -> tuple[np.ndarray, dict]:
    """Return the indices of the non-blank lines and the signature columns of their word sets."""
    words = Words.of(lines)
    hashes = words.hashes()
    ranks = (
        words.owners().view(np.uint64) << LEVEL_BITS
        | frequencies.levels[_counter_indices(hashes)]
    )
    keys = _sorted_unique(ranks << HASH_BITS | hashes >> (64 - HASH_BITS))

    counts = np.bincount((keys >> (LEVEL_BITS + HASH_BITS)).view(np.int64))
    line_indices = np.flatnonzero(counts)
    sizes = counts[line_indices]
    starts = np.cumsum(sizes) - sizes
    tokens = (keys & (2**HASH_BITS - 1)).view(np.int64)
    odd = np.bitwise_xor.reduceat((tokens >> 6 & 1) << (tokens & 63), starts)

    max_distance = 1 - threshold
    prefix_lengths = sizes * max_distance.numerator // max_distance.denominator + 1
    offsets = np.append(0, np.cumsum(prefix_lengths))
    prefix_indices = np.arange(offsets[-1]) + np.repeat(
        starts - offsets[:-1], prefix_lengths
    )
    prefix = (tokens[prefix_indices] >> (HASH_BITS - 31)).astype(np.int32)
    is_hot = (keys[prefix_indices] >> HASH_BITS) % 2**LEVEL_BITS >= frequencies.crowding
    return line_indices, {
        "fingerprint": np.add.reduceat(mix64(tokens.view(np.uint64)), starts).view(
            np.int64
        ),
        "size": sizes.astype(np.int32),
        "even": np.bitwise_xor.reduceat(1 << (tokens & 63), starts) ^ odd,
        "odd": odd,
        "prefix": to_list_array(np.where(is_hot, ~prefix, prefix), offsets),
    }


def _build_prefix_entries(sets: pa.RecordBatch) -> np.ndarray:
    lengths = pc.list_value_length(sets["prefix"]).to_numpy()
    rows = np.empty(lengths.sum(), _ENTRY_DTYPE)
    rows["token"] = sets["prefix"].flatten()
    for name in ("set_id", "size", "even", "odd"):
        rows[name] = np.repeat(sets[name].to_numpy(), lengths)
    position = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows["rest"] = rows["size"] - position
    return rows


def _filter_candidates(rows: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the entries that may match another entry.

    After sorting by token and size, each entry only needs comparing with the few that follow it.
    """
    keys = rows["token"].astype(np.int64) << 32 | rows["size"]
    order = np.argsort(keys)
    rows, keys = rows.take(order), keys[order]
    size, rest, even, odd = (
        rows[c].astype(np.int64) for c in ("size", "rest", "even", "odd")
    )

    numerator, denominator = threshold.as_integer_ratio()
    max_size_diff = np.minimum(
        (denominator + numerator) * rest // numerator - 2 * size, 2**31
    )
    indices = np.arange(len(rows))
    window_ends = np.searchsorted(keys, keys + max_size_diff, side="right")
    skip_filter = window_ends - indices > MAX_SCREENED_PARTNERS
    is_candidate = (np.maximum.accumulate(window_ends * skip_filter) > indices) | (
        rows["token"] < 0
    )

    left = right = indices[~skip_filter]
    while len(left):
        in_window = right + 1 < window_ends[left]
        left, right = left[in_window], right[in_window] + 1
        hamming_distance = sum(
            np.bitwise_count((p[left] ^ p[right]).view(np.uint64)) for p in (even, odd)
        )
        sides = [{"size": size[side], "rest": rest[side]} for side in (left, right)]
        passes_filters = may_match(*sides, hamming_distance.astype(np.int64), threshold)
        is_candidate[left[passes_filters]] = is_candidate[right[passes_filters]] = True
    return rows[is_candidate]
