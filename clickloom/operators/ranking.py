"""Exact row numbers, ranks and running totals over groups of any size.

Each uses a window within slices plus a per-slice offset, so no group has to fit in a single task.
The input is scanned several times; stage it first if it is expensive to compute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
)

from clickloom.functions.keys import key_hash, non_foldable_zero
from clickloom.operators.slices import (
    SLICE,
    Cuts,
    find_cuts,
    is_single_value_slice,
    repartition_if_large,
)

_SALT = "_salt"
_UNIT = "_unit"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weights: Sequence[str],
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Add three sums of each weight column ``w`` within the row's group.

    ``w_through`` is the running total including ties, ``w_tied`` the sum over tied rows and
    ``w_total`` the group total. Nulls sort first. ``id_cols`` distinguishes tied rows, so that a
    heavily skewed value can be salted across many tasks.
    """
    cuts = find_cuts(df, keys, order)
    sliced_df = _assign_salted_slices(df, cuts, id_cols)
    slice_window = Window.partitionBy(*keys, SLICE, _SALT).orderBy(*order)
    tie_window = Window.partitionBy(*keys, SLICE, _SALT, *order)
    totals_df = (
        repartition_if_large(sliced_df, cuts.tasks, *keys, SLICE, _SALT)
        .withColumns(
            {f"{w}_through": F.sum(w).over(slice_window) for w in weights}
            | {
                f"{w}_total": F.sum(w).over(_unbounded_window(slice_window))
                for w in weights
            }
        )
        .withColumns({f"{w}_tied": F.sum(w).over(tie_window) for w in weights})
    )
    output_columns = totals_df.drop(SLICE, _SALT).columns
    if not cuts.points:
        return totals_df.select(*output_columns)

    is_salted = is_single_value_slice(col(SLICE))
    adjusted_totals = {}
    for w in weights:
        offset, slice_total, group_total = slice_totals(w)
        running_total = when(is_salted, slice_total).otherwise(col(f"{w}_through"))
        adjusted_totals[f"{w}_through"] = offset + running_total
        adjusted_totals[f"{w}_tied"] = when(is_salted, slice_total).otherwise(
            col(f"{w}_tied")
        )
        adjusted_totals[f"{w}_total"] = coalesce(group_total, col(f"{w}_total"))
    totals_df = join_slice_totals(
        totals_df, sliced_df, cuts, {w: F.sum(w) for w in weights}
    )
    return totals_df.withColumns(adjusted_totals).select(*output_columns)


def average_rank(weight: str) -> Column:
    """Return the 1-based average rank among rows of weight 1. Requires :func:`with_running_totals`."""
    return col(f"{weight}_through") - (col(f"{weight}_tied") - 1) / 2


def with_position(
    df: DataFrame, order: Sequence[str], keys: Sequence[str] = (), name: str = "row_pos"
) -> DataFrame:
    """Add consecutive 0-based row numbers within each group. ``order`` must have no ties."""
    totals_df = with_running_totals(df.withColumn(_UNIT, lit(1)), keys, order, [_UNIT])
    return totals_df.select(*df.columns, (col(f"{_UNIT}_through") - 1).alias(name))


def filter_by_position(
    df: DataFrame, order: Sequence[str], start: int, stop: int
) -> DataFrame:
    """Return rows with ``start <= row_pos < stop``, shuffling only the overlapping slices."""
    cuts = find_cuts(df, (), order)
    sliced_df = cuts.assign(df)
    offset, slice_total, _ = slice_totals("rows")
    overlapping_df = join_slice_totals(
        sliced_df, sliced_df, cuts, {"rows": count("*")}
    ).filter((offset < stop) & (slice_total.isNull() | (offset + slice_total > start)))
    position = offset + row_number().over(Window.partitionBy(SLICE).orderBy(*order)) - 1
    numbered_df = overlapping_df.select(*df.columns, position.alias("row_pos"))
    return numbered_df.filter(col("row_pos").between(start, stop - 1))


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "score",
    id_col: str = "click_id",
) -> DataFrame:
    """Add ``rank`` (1-based, ties averaged) and ``rank_share`` (rank divided by group size).

    Both are null for a null value, but the row still counts towards the group size.
    """
    has_value = col(value_col).isNotNull()
    weighted_df = df.withColumns({_UNIT: lit(1), "_present": has_value.cast("int")})
    totals_df = with_running_totals(
        weighted_df, keys, [value_col], [_UNIT, "_present"], [id_col]
    )
    rank = when(has_value, average_rank("_present"))
    rank_share = rank / col(f"{_UNIT}_total")
    return totals_df.select(
        *df.columns, rank.alias("rank"), rank_share.alias("rank_share")
    )


def with_dense_rank(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), id_col: str = "click_id"
) -> DataFrame:
    """Add the 1-based ``dense_rank`` of each value within its group, or null for null values."""
    cuts = find_cuts(df, keys, [value_col])
    sliced_df = _assign_salted_slices(df, cuts, [id_col])
    has_value = col(value_col).isNotNull()
    slice_window = Window.partitionBy(*keys, SLICE, _SALT, has_value).orderBy(value_col)
    partitioned_df = repartition_if_large(sliced_df, cuts.tasks, *keys, SLICE, _SALT)
    ranked_df = partitioned_df.withColumn(
        "dense_rank", F.dense_rank().over(slice_window)
    )
    ranked_df = join_slice_totals(
        ranked_df, sliced_df, cuts, {"values": count_distinct(value_col)}
    )
    offset, _, _ = slice_totals("values")
    dense_rank = when(has_value, offset + col("dense_rank"))
    return ranked_df.select(*df.columns, dense_rank.alias("dense_rank"))


def with_lag(
    df: DataFrame, value_col: str, order: Sequence[str], name: str
) -> DataFrame:
    """Add the previous row's ``value_col`` over the whole table. ``order`` must have no ties."""
    cuts = find_cuts(df, (), order)
    sliced_df = cuts.assign(df)
    slice_window = Window.partitionBy(SLICE).orderBy(*order)
    lagged_df = repartition_if_large(sliced_df, cuts.tasks, SLICE).withColumns(
        {
            name: lag(value_col).over(slice_window),
            "_opens_slice": row_number().over(slice_window) == 1,
        }
    )
    boundary_values_df = (
        _aggregate_per_slice(
            sliced_df, cuts, {"_last": max_by(value_col, struct(*order))}
        )
        .withColumn("_handed_over", lag("_last").over(_cross_slice_window(cuts)))
        .drop("_last")
    )
    previous_value = when(col("_opens_slice"), col("_handed_over")).otherwise(col(name))
    return _join_per_slice(lagged_df, boundary_values_df, cuts).select(
        *df.columns, previous_value.alias(name)
    )


def join_slice_totals(
    df: DataFrame, sliced_df: DataFrame, cuts: Cuts, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate ``sliced_df`` per slice and join the result to ``df`` for :func:`slice_totals`."""
    window = _cross_slice_window(cuts)
    total_exprs = {}
    for name in aggregates:
        total_exprs[f"_earlier_{name}"] = F.sum(name).over(window) - col(name)
        total_exprs[f"_within_{name}"] = col(name)
        total_exprs[f"_overall_{name}"] = F.sum(name).over(_unbounded_window(window))
    totals_df = (
        _aggregate_per_slice(sliced_df, cuts, aggregates)
        .withColumns(total_exprs)
        .drop(*aggregates)
    )
    return _join_per_slice(df, totals_df, cuts)


def slice_totals(name: str) -> tuple[Column, Column, Column]:
    """Return an aggregate's sums over the group's preceding slices, current slice and all slices.

    For a group that is not split into slices, the first is 0 and the others are null.
    """
    offset = coalesce(col(f"_earlier_{name}"), lit(0))
    return offset, col(f"_within_{name}"), col(f"_overall_{name}")


def _assign_salted_slices(
    df: DataFrame, cuts: Cuts, id_cols: Sequence[str]
) -> DataFrame:
    """Assign slices and salt the single-value ones, whose rows are all tied and need no ordering."""
    salt = pmod(key_hash(id_cols), lit(len(cuts.points) + 1))
    is_salted = is_single_value_slice(col(SLICE))
    return cuts.assign(df).withColumn(_SALT, when(is_salted, salt).otherwise(0))


def _aggregate_per_slice(
    sliced_df: DataFrame, cuts: Cuts, aggregates: Mapping[str, Column]
) -> DataFrame:
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return sliced_df.filter(cuts.is_cut()).groupBy(*cuts.keys, SLICE).agg(*agg_exprs)


def _cross_slice_window(cuts: Cuts) -> WindowSpec:
    """Return a window over one row per slice. The slice count is bounded, so it stays small."""
    return Window.partitionBy(*cuts.keys, non_foldable_zero([SLICE])).orderBy(SLICE)


def _join_per_slice(df: DataFrame, per_slice_df: DataFrame, cuts: Cuts) -> DataFrame:
    """Broadcast-join ``per_slice_df``, which is always small: at most three rows per cut point."""
    key_aliases = {key: f"_of_{key}" for key in (*cuts.keys, SLICE)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = df.join(
        broadcast(per_slice_df.withColumnsRenamed(key_aliases)), join_conditions, "left"
    )
    return joined_df.drop(*key_aliases.values())


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
