"""Variable-order Markov models over the UTF-8 bytes of short texts.

An n-gram is a symbol and up to ``order`` preceding symbols, packed into one long. No symbol is 0,
so n-grams of different lengths never collide. Dropping the last symbol gives the n-gram's context.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    rint,
    shiftright,
    sort_array,
    struct,
    when,
)

from clickloom import storage
from clickloom.llm.frames import with_struct_fields
from clickloom.llm.words import to_list_array, iter_chunks, segment_sums, text_bytes
from clickloom.operators.lookups import left_join_lookup

# Bytes map to symbols 1 to 256. END is predicted like any other symbol; START is only context.
END, START = 257, 258
SYMBOL_BITS = 9
MAX_ORDER = 63 // SYMBOL_BITS - 1

GROUPS = (0, 1)

# N-grams with at least this share of the scored symbols are broadcast; the rest are joined.
HEAD_MIN_SUPPORT = 4e-6

# Quantize to multiples of a power of two so sums are exact and independent of summation order.
_STEPS_PER_NAT = 2.0**32


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and END symbol, and each text's offsets into them."""
    content, byte_offsets = text_bytes(texts)
    symbols = np.insert(
        np.frombuffer(content, np.uint8).astype(np.int64) + 1, byte_offsets[1:], END
    )
    offsets = byte_offsets + np.arange(len(byte_offsets))
    position = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
    ngrams = symbols.copy()
    for lag in range(1, order + 1):
        ngrams |= (
            np.where(position >= lag, np.roll(symbols, lag), START) << SYMBOL_BITS * lag
        )
    return ngrams, offsets


def count_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    """Return (group, gram, count) over all (group, text) rows, where group is a small integer."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie in 0..{MAX_ORDER}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["group"].to_numpy()
            for group in np.unique(groups):
                for chunk in iter_chunks(batch["text"].filter(groups == group)):
                    ngrams, counts = np.unique(
                        extract_ngrams(chunk, order)[0], return_counts=True
                    )
                    group_ids = np.full_like(ngrams, group)
                    yield pa.record_batch(
                        {"group": group_ids, "gram": ngrams, "count": counts}
                    )

    partial_counts_df = texts_df.select("group", "text").mapInArrow(
        count_partition, "group long, gram long, count long"
    )
    return partial_counts_df.groupBy("group", "gram").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class MarkovPair:
    """Models for groups 0 and 1, using Witten-Bell interpolation with a uniform base distribution.

    ``grams`` holds the per-group ``count`` of every observed n-gram, with no frequency cutoff.
    ``contexts`` holds the ``total`` and distinct (``kinds``) counts of the symbols following each
    context. Both are staged tables, so the models are valid only while the staged data exists.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame

    @classmethod
    def from_counts(cls, counts_df: DataFrame, order: int) -> "MarkovPair":
        """Build the models by aggregating :func:`count_ngrams` output for every n-gram length."""
        suffixes_df = counts_df.withColumn("suffix", explode(_suffixes(order)))
        sums = [F.sum(when(col("group") == g, col("count"))) for g in GROUPS]
        ngrams_df = suffixes_df.groupBy("suffix").agg(
            *[sums[g].alias(f"count{g}") for g in GROUPS]
        )
        ngrams_df = storage.stage(ngrams_df)
        contexts_df = ngrams_df.groupBy(_context()).agg(
            *[F.sum(f"count{g}").alias(f"total{g}") for g in GROUPS],
            *[F.count(f"count{g}").alias(f"kinds{g}") for g in GROUPS],
        )
        return cls(order, ngrams_df, storage.stage(contexts_df))

    def has_both_groups(self) -> bool:
        """Return whether each model was trained on at least one text."""
        return not self.contexts.filter(
            "context = 0 AND kinds0 > 0 AND kinds1 > 0"
        ).isEmpty()

    def probabilities(self, ngrams_df: DataFrame) -> DataFrame:
        """Add ``probability0`` and ``probability1`` of each distinct ``gram``'s last symbol."""
        suffixes_df = ngrams_df.select(
            "*", posexplode(_suffixes(self.order)).alias("length", "suffix")
        )
        suffixes_df = suffixes_df.select("*", _context())
        joined_df = left_join_lookup(suffixes_df, self.grams, ["suffix"])
        joined_df = left_join_lookup(
            joined_df, self.contexts, ["context"], keys_like=suffixes_df
        )
        count_cols = [
            f"{name}{g}" for name in ("count", "total", "kinds") for g in GROUPS
        ]
        levels = sort_array(collect_list(struct("length", *count_cols)))
        return joined_df.groupBy(*ngrams_df.columns).agg(
            *[
                _interpolated_probability(levels, g).alias(f"probability{g}")
                for g in GROUPS
            ]
        )

    @storage.keeps_only_result
    def log_ratios(
        self, texts_df: DataFrame, head_support: float = HEAD_MIN_SUPPORT
    ) -> DataFrame:
        """Add ``log_ratio``, the per-symbol log-likelihood of ``text`` in group 1 minus group 0.

        The log odds of at most ``1 / head_support`` frequent n-grams are broadcast. The rest are
        looked up with a join, which therefore has no hot keys. The result is the same either way.
        """
        order = self.order
        indexed_df = storage.stage(
            texts_df.withColumn("text_id", monotonically_increasing_id())
        )
        ngrams_df = count_ngrams(indexed_df.withColumn("group", lit(0)), order).drop(
            "group"
        )
        quantized_log_odds = rint(
            log(col("probability1") / col("probability0")) * _STEPS_PER_NAT
        )
        log_odds_df = self.probabilities(ngrams_df).withColumn(
            "log_odds", quantized_log_odds / _STEPS_PER_NAT
        )
        log_odds_df = storage.stage(log_odds_df.select("gram", "count", "log_odds"))

        is_frequent = col("count") >= head_support * (
            log_odds_df.agg(F.sum("count")).first()[0] or 0
        )
        head_table = (
            log_odds_df.filter(is_frequent)
            .select("gram", "log_odds")
            .toArrow()
            .sort_by("gram")
        )
        head_broadcast = texts_df.sparkSession.sparkContext.broadcast(
            [c.to_numpy() for c in head_table.columns]
        )

        @arrow_udf("symbols long, head_sum double, rare array<long>")
        def sum_head(batch: pa.Array) -> pa.Array:
            chunks = iter_chunks(batch)
            return pa.concat_arrays(
                [
                    _sum_head_log_odds(chunk, order, *head_broadcast.value)
                    for chunk in chunks
                ]
            )

        head_sums_df = storage.stage(with_struct_fields(indexed_df, sum_head("text")))
        rare_df = head_sums_df.select("text_id", explode("rare").alias("gram"))
        rare_df = rare_df.join(log_odds_df.filter(~is_frequent), "gram", "left")
        tail_sums_df = rare_df.groupBy("text_id").agg(
            F.sum("log_odds").alias("tail_sum")
        )
        log_ratio = (col("head_sum") + coalesce("tail_sum", lit(0.0))) / col("symbols")
        return head_sums_df.join(tail_sums_df, "text_id", "left").select(
            *texts_df.columns, log_ratio.alias("log_ratio")
        )


def _suffixes(order: int) -> Column:
    masks = [2 ** (SYMBOL_BITS * (length + 1)) - 1 for length in range(order + 1)]
    return array(*[col("gram").bitwiseAND(mask) for mask in masks])


def _context() -> Column:
    return shiftright("suffix", SYMBOL_BITS).alias("context")


def _interpolated_probability(levels: Column, group: int) -> Column:
    """Interpolate a probability over contexts of increasing length, skipping unseen contexts."""

    def interpolate(lower_order_prob: Column, level: Column) -> Column:
        count, total, num_distinct = (
            level[f"{name}{group}"] for name in ("count", "total", "kinds")
        )
        prob = (coalesce(count, lit(0)) + num_distinct * lower_order_prob) / (
            total + num_distinct
        )
        return coalesce(prob, lower_order_prob)

    return aggregate(levels, lit(1 / END), interpolate)


def _sum_head_log_odds(
    texts: pa.Array, order: int, head_ngrams: np.ndarray, log_odds: np.ndarray
) -> pa.Array:
    """Return each text's symbol count, summed log odds of its head n-grams, and remaining n-grams.

    ``head_ngrams`` must be sorted.
    """
    ngrams, offsets = extract_ngrams(texts, order)
    indices = np.searchsorted(head_ngrams, ngrams)
    is_rare = np.append(head_ngrams, 0)[indices] != ngrams
    sums = segment_sums(
        np.where(is_rare, 0.0, np.append(log_odds, 0.0)[indices]), offsets
    )
    rare_ngrams = to_list_array(
        ngrams[is_rare], np.append(0, np.cumsum(is_rare))[offsets]
    )
    columns = [np.diff(offsets).astype(np.int64), sums, rare_ngrams]
    return pa.StructArray.from_arrays(columns, ["symbols", "head_sum", "rare"])
