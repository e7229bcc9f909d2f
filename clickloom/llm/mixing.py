"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled once per epoch and concatenated into a stream, which is split
into blocks with a fixed word count. The mix is a sequence of slots. Slot ``i`` maps to the
golden-ratio point ``i * stride mod num_slots``, the cumulative weights assign that point to a
source, and a source's k-th slot receives its k-th block. The points form a permutation, so every
source gets exactly one slot per block, evenly distributed over any range of the mix.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from clickloom import storage
from clickloom.functions.keys import quoted
from clickloom.llm.frames import get_shuffle_partitions
from clickloom.llm.joins import GROUP_SIZE, salted_join
from clickloom.operators.ranking import with_running_totals

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"

GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
NUM_STRIDE_CANDIDATES = 64
SLICES_PER_TASK = 4

# Rows with the same id, source and text are treated as one document.
_DOCUMENT_KEY_COLUMN = "document"
_PIECE_COLUMNS = ("slot", "slot_offset", "epoch", "first_word", "words")


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget`` times the corpus's words, up to ``max_epochs`` per source."""

    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A planned mix.

    ``documents`` holds each document's doc_id, source, size in words, source_size and the source's
    target. ``pieces`` maps document spans (``words`` words starting at ``first_word``) to a
    ``slot`` and ``slot_offset`` for each ``epoch``. Only a source's last block can be partial.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return every document with the number of words ``taken`` from it, including repeats."""
        word_counts = self.pieces.groupBy(_DOCUMENT_KEY_COLUMN).agg(
            F.sum("words").alias("taken")
        )
        return (
            self.documents.join(word_counts, _DOCUMENT_KEY_COLUMN, "left")
            .fillna({"taken": 0})
            .drop(_DOCUMENT_KEY_COLUMN)
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return one row per piece, with its document's columns and ``text`` sliced to its span.

        Sort by slot and slot_offset to get the mix order. Concatenating a document's pieces from
        one epoch reproduces its text, including whitespace.
        """
        keyed_docs = docs.select(
            _document_key(), struct(*map(quoted, docs.columns)).alias("row")
        )
        row_number = F.row_number().over(
            Window.partitionBy(_DOCUMENT_KEY_COLUMN).orderBy(_DOCUMENT_KEY_COLUMN)
        )
        unique_docs = keyed_docs.withColumn("repeat", row_number).filter(
            col("repeat") == 1
        )
        pieces_by_doc = self.pieces.groupBy(_DOCUMENT_KEY_COLUMN).agg(
            collect_list(struct(*_PIECE_COLUMNS)).alias("pieces"),
            bool_and(col("words") == col("size")).alias("whole"),
        )
        words_with_whitespace = regexp_extract_all(
            "row.text", lit(WHITESPACE_PATTERN + WORD_PATTERN + WHITESPACE_PATTERN), 0
        )
        tokenised_docs = unique_docs.join(
            pieces_by_doc, _DOCUMENT_KEY_COLUMN
        ).withColumn("split", when(~col("whole"), words_with_whitespace))

        def build_piece_row(piece: Column) -> Column:
            piece_text = array_join(
                F.slice("split", piece.first_word + 1, piece.words), ""
            )
            row = col("row").withField("text", coalesce(piece_text, "row.text"))
            for name in _PIECE_COLUMNS:
                row = row.withField(name, piece[name])
            return row

        return tokenised_docs.select(inline(transform("pieces", build_piece_row)))


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan a mix of ``docs`` (doc_id, source, text) according to ``weights`` (source, weight).

    The budget is allocated to sources in proportion to weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed until no target exceeds
    its cap. Each source contributes its target, rounded to the nearest word. The result is
    deterministic regardless of input order and partitioning.

    Words are split on ASCII whitespace, so null, empty and blank texts have no words and are not
    sampled; a long text spans multiple blocks. Null is a valid source, and ids may be null. A
    source without a positive weight contributes nothing, and multiple weights for one source are
    summed. Rows are deduplicated on id, source and text. Other columns are ignored, and empty input
    produces an empty mix.
    """
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        _document_key(),
        "doc_id",
        "source",
        _source_join_key(),
        word_count.alias("size"),
    )
    doc_sizes = storage.stage(doc_sizes.distinct())
    sources = storage.stage(_compute_source_targets(doc_sizes, weights, settings))
    documents = salted_join(doc_sizes, sources, ["stream"], _DOCUMENT_KEY_COLUMN).drop(
        GROUP_SIZE
    )
    documents = storage.stage(documents)
    pieces = _blocks(documents, settings).join(
        _assign_slots(sources, settings), ["stream", "block"]
    )
    return Mix(
        documents.drop("stream", "quota"),
        pieces.select(
            _DOCUMENT_KEY_COLUMN, "doc_id", "source", "size", *_PIECE_COLUMNS
        ),
    )


def golden_stride(num_slots: int) -> int:
    """Return a low-discrepancy stride that is coprime to ``num_slots`` and near its golden section.

    Smaller terms in the continued fraction of ``stride / num_slots`` mean lower discrepancy.
    """

    def discrepancy_score(stride: int) -> float:
        term_sum, dividend = 0, num_slots
        while stride:
            term_sum, dividend, stride = (
                term_sum + dividend // stride,
                stride,
                dividend % stride,
            )
        return term_sum if dividend == 1 else math.inf

    ideal = round(num_slots * GOLDEN_SECTION)
    candidates = range(
        max(ideal - NUM_STRIDE_CANDIDATES, 1),
        min(ideal + NUM_STRIDE_CANDIDATES, num_slots),
    )
    return min(
        candidates,
        key=lambda stride: (discrepancy_score(stride), abs(stride - ideal)),
        default=1,
    )


def _document_key() -> Column:
    content_hash = xxhash64(isnull("source"), "source", isnull("text"), "text")
    return concat_ws(":", col("doc_id").cast("string"), F.hex(content_hash)).alias(
        _DOCUMENT_KEY_COLUMN
    )


def _source_join_key() -> Column:
    """Encode the source as a non-null join key."""
    prefixed_source = concat(lit("="), col("source").cast("string"))
    return coalesce(prefixed_source, lit("")).alias("stream")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return (stream, source_size, group_size, target, quota); quota is the rounded target."""
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("stream").agg(
        F.sum("size").alias("source_size"), count("*").alias(GROUP_SIZE)
    )
    constraint_cols = {
        "weight": greatest("weight", lit(0.0)),
        "cap": settings.max_epochs * col("source_size"),
    }
    sources = storage.stage(
        source_sizes.join(source_weights, "stream", "left").withColumns(constraint_cols)
    )
    budget = settings.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)

    # Water-filling: sources reach their caps in order of cap / weight. Assuming all earlier sources
    # are capped gives a words-per-weight rate for the rest; the true rate is the maximum of these.
    active_sources = sources.filter(col("weight") > 0).withColumn(
        "full_at", expr("cap / weight")
    )
    active_sources = with_running_totals(
        active_sources, (), ["full_at"], ["cap", "weight"], ["stream"]
    )
    remaining_words = budget - (col("cap_through") - col("cap_tied"))
    remaining_weight = col("weight_total") - col("weight_through") + col("weight_tied")
    words_per_weight = (
        active_sources.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )

    target = least(words_per_weight * col("weight"), col("cap").cast("double"))
    source_targets = sources.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )
    return source_targets.drop(*constraint_cols)


def _blocks(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Split each source's shuffled documents into pieces at block boundaries, up to its quota."""
    size = col("size")
    quota = col("quota")
    block_words = settings.block_words
    epochs = sequence(
        lit(0), _integer_divide(quota - 1, col("source_size")).cast("int")
    )
    doc_epochs = documents.filter((size > 0) & (quota > 0)).withColumn(
        "epoch", explode(epochs)
    )
    sort_key = shiftrightunsigned(
        xxhash64(_DOCUMENT_KEY_COLUMN, "epoch", lit(settings.seed)), 1
    )
    keyed_docs = doc_epochs.withColumn("draw", sort_key)
    doc_offsets = _with_offset(
        keyed_docs, ["stream", "epoch"], ["draw", _DOCUMENT_KEY_COLUMN], 2**63, size
    )

    start = col("epoch") * col("source_size") + col("offset")
    stop = least(start + size, quota)
    block_ids = sequence(
        _integer_divide(start, block_words), _integer_divide(stop - 1, block_words)
    )
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    return (
        doc_offsets.filter(start < quota)
        .withColumn("block", explode(block_ids))
        .withColumns(
            {
                "slot_offset": (piece_start - block_start).cast("int"),
                "first_word": (piece_start - start).cast("int"),
                "words": (least(stop, block_start + block_words) - piece_start).cast(
                    "int"
                ),
            }
        )
    )


def _assign_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return (stream, block, slot): each slot's source and its rank among that source's slots."""
    num_blocks = _integer_divide(col("quota") - 1, settings.block_words) + 1
    block_counts = sources.filter(col("quota") > 0).select(
        "stream", num_blocks.alias("blocks")
    )
    num_sources, num_slots = block_counts.agg(
        count("*"), coalesce(F.sum("blocks"), lit(0))
    ).first()
    ranges = with_running_totals(block_counts, (), ["stream"], ["blocks"]).select(
        "stream",
        expr("blocks_through - blocks AS low"),
        expr("blocks_through - 1 AS high"),
    )

    # Run the range join on equal-width bins so a large source's points are spread across tasks.
    bin_width = (
        num_slots // (num_sources + SLICES_PER_TASK * get_shuffle_partitions(sources))
        + 1
    )
    bin_ids = sequence(
        _integer_divide(col("low"), bin_width), _integer_divide(col("high"), bin_width)
    )
    point = (
        col("slot").cast("decimal(19,0)") * golden_stride(num_slots) % max(num_slots, 1)
    )
    points = (
        sources.sparkSession.range(num_slots)
        .toDF("slot")
        .withColumn("point", point.cast("long"))
    )
    assigned_slots = (
        points.withColumn("cell", _integer_divide(col("point"), bin_width))
        .join(ranges.withColumn("cell", explode(bin_ids)), "cell")
        .filter(col("point").between(col("low"), col("high")))
    )
    assigned_slots = storage.stage(assigned_slots.select("stream", "slot"))
    ranked_slots = _with_offset(assigned_slots, ["stream"], ["slot"], num_slots, lit(1))
    return ranked_slots.withColumnRenamed("offset", "block")


def _with_offset(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    upper_bound: int,
    weight: Column,
) -> DataFrame:
    """Add ``offset``, the cumulative weight of the preceding rows in each group.

    The first order column must be uniformly distributed over ``0..upper_bound``, so that
    equal-width slices of that range spread even the largest group across all tasks.
    """
    slice_width = upper_bound // (SLICES_PER_TASK * get_shuffle_partitions(df)) + 1
    sliced = df.withColumn("slice", _integer_divide(col(order[0]), slice_width))
    group_window = Window.partitionBy(*keys).orderBy("slice")
    slice_totals = sliced.groupBy(*keys, "slice").agg(F.sum(weight).alias("offset"))
    slice_offsets = slice_totals.withColumn(
        "offset", F.sum("offset").over(group_window) - col("offset")
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    offset = col("offset") + F.sum(weight).over(slice_window) - weight
    return (
        sliced.join(slice_offsets, [*keys, "slice"])
        .withColumn("offset", offset)
        .drop("slice")
    )
