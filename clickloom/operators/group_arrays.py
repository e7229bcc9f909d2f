"""Vectorized group features for a single partition, computed from integer arrays.

Spark's window functions keep a sorted copy of the rows for each key set, and recompile dozens of
classes in every task. Here each task holds its rows once, and a key set adds only a group ID per row.
"""

from collections.abc import Iterator, Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.functions.statistics import SKEW_NOISE_FLOOR
from clickloom.operators.slices import SLICE
from clickloom.operators.specs import ORDERED_OPS, FeatureSpec

SUMMARY_COLUMN = "_summary"
FRACTIONAL_OPS = frozenset({"mean", "var", "skew"})
BATCH_ROWS = 10_000


def with_group_features(
    batches: Iterator[pa.RecordBatch],
    specs: Sequence[FeatureSpec],
    order: Sequence[str],
    time: str,
    kept: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``kept`` columns plus one per spec, given whole group slices and their summary rows."""
    if not (batch_list := list(batches)):
        return
    table, summaries = pa.Table.from_batches(batch_list), None
    if SUMMARY_COLUMN in table.column_names:
        summaries = table.filter(table[SUMMARY_COLUMN].is_valid())
        table = table.drop_columns(SUMMARY_COLUMN).filter(
            table[SUMMARY_COLUMN].is_null()
        )
    if not len(table):
        return
    if any(spec.op in ORDERED_OPS for spec in specs):
        table = table.combine_chunks().sort_by([(name, "ascending") for name in order])
    combined = (
        table
        if summaries is None
        else pa.concat_tables([table, summaries.drop_columns(SUMMARY_COLUMN)])
    )

    @cache
    def factorize(*names: str) -> np.ndarray:
        if len(names) == 1:
            return _dictionary_encode(combined[names[0]].combine_chunks())
        return _dictionary_encode(
            pa.array(factorize(*names[:-1]) * len(combined) + factorize(names[-1]))
        )

    features = {}
    for keys in dict.fromkeys(spec.keys for spec in specs):
        group_ids, summary_group_ids = np.split(factorize(SLICE, *keys), [len(table)])
        group_index = _GroupIndex(group_ids)
        for spec in (spec for spec in specs if spec.keys == keys):
            if spec.op == "uniq":
                pair_ids = factorize(SLICE, *keys, spec.value)[: len(table)]
                value = group_index.distinct(pair_ids, table[spec.value])
            elif spec.op in ORDERED_OPS:
                value = group_index.in_order(spec.op, table[time].to_numpy())
            else:
                value = group_index.statistic(
                    spec.op, table[time if spec.op == "rows" else spec.value]
                )
            if len(summary_group_ids):
                summary_values = pc.struct_field(
                    summaries[SUMMARY_COLUMN], spec.name
                ).combine_chunks()
                valid_summary_ids = pa.array(summary_group_ids).filter(
                    summary_values.is_valid()
                )
                summary_values = summary_values.drop_null().take(
                    pc.index_in(group_ids, valid_summary_ids)
                )
                value = _combine_across_slices(
                    spec.op, value, summary_values.cast(value.type), table[time]
                )
            features[spec.name] = value
    columns = {name: table[name] for name in kept} | {
        s.name: features[s.name] for s in specs
    }
    yield from pa.table(columns).to_batches(BATCH_ROWS)


class _GroupIndex:
    """Per-row group IDs for one key set, over rows sorted in event order."""

    def __init__(self, group_ids: np.ndarray):
        self.numbers = group_ids
        self.sizes = np.bincount(group_ids)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each row's group."""
        return np.bincount(self.numbers, values)[self.numbers]

    def distinct(self, pair_ids: np.ndarray, values: pa.ChunkedArray) -> pa.Array:
        """Count the distinct non-null values in each row's group, given (group, value) pair IDs."""
        row_indices = np.arange(len(pair_ids))
        row_by_pair = np.empty(pair_ids.max() + 1, np.int64)
        row_by_pair[pair_ids] = row_indices
        is_representative = (
            row_by_pair[pair_ids] == row_indices
        ) & values.is_valid().to_numpy()
        return pa.array(self.total(is_representative).astype(np.int64))

    def in_order(self, op: str, timestamps: np.ndarray) -> pa.Array:
        """Compute a running count, or the time gap to the previous or next row in the group."""
        sort_order, positions, rows_before = self._ranking
        running_count = (
            rows_before
            if op in ("before", "prev")
            else self.sizes[self.numbers] - 1 - rows_before
        )
        if op in ("before", "after"):
            return pa.array(running_count)
        offset = 1 if op == "next" else -1
        adjacent_rows = sort_order.take(positions + offset, mode="clip")
        return pa.array(
            offset * (timestamps[adjacent_rows] - timestamps), mask=running_count == 0
        )

    def statistic(self, op: str, column: pa.ChunkedArray) -> pa.Array:
        """Compute the count, mean, sample variance or bias-corrected skewness, ignoring nulls."""
        is_valid = column.is_valid().to_numpy()
        n = self.total(is_valid)
        if op not in FRACTIONAL_OPS:
            return pa.array(n.astype(np.int64))
        values = column.fill_null(0).to_numpy().astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            if op == "mean":
                return pa.array(self.total(values) / n, mask=n < 1)
            # Shift each group by one of its own values so a constant group has exactly zero variance.
            origin = np.zeros(len(self.sizes))
            origin[self.numbers[is_valid]] = values[is_valid]
            shifted = np.where(is_valid, values - origin[self.numbers], 0)
            deviation = np.where(is_valid, shifted - self.total(shifted) / n, 0)
            sum_squares = self.total(deviation * deviation)
            if op == "var":
                return pa.array(sum_squares / (n - 1), mask=n < 2)
            skew = (
                self.total(deviation * deviation * deviation)
                / sum_squares**1.5
                * n
                * np.sqrt(n - 1)
                / (n - 2)
            )
        is_zero_skew = (sum_squares == 0) | (abs(skew) < SKEW_NOISE_FLOOR)
        return pa.array(np.where(is_zero_skew, 0, skew), mask=n < 3)

    @cached_property
    def _ranking(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row indices sorted by group, and each row's position in that order and within its group."""
        row_indices = np.arange(len(self.numbers))
        positions = np.empty_like(self.numbers)
        # Sorting (group, row) packed into one integer is several times faster than a stable argsort.
        sort_order = np.sort(self.numbers << 32 | row_indices) & (2**32 - 1)
        positions[sort_order] = row_indices
        return (
            sort_order,
            positions,
            positions - (self.sizes.cumsum() - self.sizes)[self.numbers],
        )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return (
        values.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def _combine_across_slices(
    op: str, local: pa.Array, summary: pa.Array, timestamps: pa.ChunkedArray
) -> pa.Array:
    match op:
        case "before" | "after":
            return pc.add(local, summary.fill_null(0))
        case "next":
            return pc.coalesce(local, pc.subtract(summary, timestamps))
        case "prev":
            return pc.coalesce(local, pc.subtract(timestamps, summary))
        case _:
            return pc.coalesce(summary, local)
