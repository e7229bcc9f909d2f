"""Compute features for multiple key sets with a single shuffle of the rows.

The rows are partitioned once, by the *anchor* keys that all the key sets share. Every window then
needs only a local sort. A hot anchor key that is too large for one task is split into time slices.
A group that spans several slices adds one *summary row* to each of them, holding the cross-slice
context: the group's statistics, its row counts in earlier and later slices, and the adjacent
timestamps. Summary rows go through the same shuffle and are read by the same windows, so handling
skew requires neither a join nor a second shuffle of the rows.

A large table is repartitioned into tasks of bounded size. If the features read only integer columns,
those tasks use arrays instead of windows; see :mod:`clickloom.operators.group_arrays`.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    var_samp,
    when,
)
from pyspark.sql.types import AtomicType, DoubleType, IntegralType, LongType, StructType

from clickloom import storage
from clickloom.functions.arrow import map_wide_rows
from clickloom.functions.statistics import sample_skewness
from clickloom.operators.group_arrays import (
    FRACTIONAL_OPS,
    SUMMARY_COLUMN,
    with_group_features,
)
from clickloom.operators.group_stats import GroupingSets, aggregate_grouping_sets
from clickloom.operators.slices import (
    SLICE,
    Cuts,
    repartition_by_keys,
    needs_repartition,
    repartition_if_large,
)
from clickloom.operators.specs import ORDERED_OPS, FeatureSpec

# Each window pass keeps a sorted copy of a task's rows. The combined size of the copies may be up
# to this multiple of the task's budget.
DUPLICATION_BUDGET_FACTOR = 4


def attach_group_windows(
    df: DataFrame,
    specs: Sequence[FeatureSpec],
    source_df: DataFrame,
    cuts: Cuts,
    time: str,
) -> DataFrame:
    """Add a column per spec, partitioning by ``cuts.keys`` and ordering events by ``cuts.order``.

    ``source_df`` holds the same rows before any features were added and is used for the summaries.
    Values on rows with a null key are undefined; the caller must set them to null.
    """
    output_columns = [*df.columns, *[spec.name for spec in specs]]
    required_columns = {
        *cuts.order,
        time,
        *(name for spec in specs for name in _keys_with_value(spec)),
    } - {None}
    input_schema, df = df.schema, cuts.assign(df)
    if cuts.points:
        skewed_df = source_df.filter(cuts.is_cut()).select(
            *[c for c in source_df.columns if c in required_columns]
        )
        summaries_df = _build_slice_summaries(
            _repartition_by_slice(skewed_df, specs, cuts), specs, cuts, time
        )
        df = df.unionByName(summaries_df, allowMissingColumns=True)
    passes = list(_plan_window_passes(specs, cuts.keys))
    window_tasks = math.ceil(
        cuts.load * max(len(passes) / DUPLICATION_BUDGET_FACTOR, 1)
    )
    if not needs_repartition(df, window_tasks):
        df = df.repartition(*cuts.keys, SLICE)
    elif _supports_array_path(input_schema, required_columns):
        compute_features = partial(
            with_group_features,
            specs=specs,
            order=cuts.order,
            time=time,
            kept=input_schema.names,
        )
        df = repartition_by_keys(df, cuts.tasks, *cuts.keys, SLICE)
        return map_wide_rows(
            df, compute_features, _build_output_schema(input_schema, specs, time)
        )
    else:
        df = repartition_by_keys(df, window_tasks, *cuts.keys, SLICE)
    for keys in passes:
        df = df.withColumns(_window_columns(keys, specs, cuts, col(time)))
    if cuts.points:
        df = df.filter(col(SUMMARY_COLUMN).isNull())
    return df.select(*output_columns)


def _supports_array_path(schema: StructType, required_columns: set[str]) -> bool:
    integer_columns = {
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    }
    return required_columns <= integer_columns and all(
        isinstance(field.dataType, AtomicType) for field in schema
    )


def _build_output_schema(
    schema: StructType, specs: Sequence[FeatureSpec], time: str
) -> StructType:
    gap_type = schema[time].dataType
    types_by_op = dict.fromkeys(FRACTIONAL_OPS, DoubleType()) | {
        "next": gap_type,
        "prev": gap_type,
    }
    output_schema = schema.toNullable()
    for spec in specs:
        output_schema.add(spec.name, types_by_op.get(spec.op, LongType()))
    return output_schema


def _plan_window_passes(
    specs: Sequence[FeatureSpec], anchor_keys: Sequence[str]
) -> Iterator[list[str]]:
    """Yield the partition keys of each window pass, in an order that lets Spark reuse sorts.

    A distinct count takes two passes: one on its keys plus the value flags each value's first row,
    and a later one on its keys counts the flags. A pass that needs no row ordering can reuse the
    sort of a finer-grained pass if it directly follows it and its keys are a prefix of that sort.
    """
    distinct_dependencies = {
        (frozenset(s.keys), _keys_with_value(s)) for s in specs if s.op == "uniq"
    }
    ordered_key_sets = {frozenset(s.keys) for s in specs if s.op in ORDERED_OPS}
    ordered_key_sets |= {finer_keys for _, finer_keys in distinct_dependencies}
    key_sets = ordered_key_sets | {frozenset(spec.keys) for spec in specs}
    pending = sorted(key_sets, key=lambda keys: (-len(keys), sorted(keys)))
    while pending:
        chain = [pending.pop(0)]
        for keys in list(pending):
            dependencies_met = not any(
                (keys, finer_keys) in distinct_dependencies for finer_keys in pending
            )
            if keys < chain[-1] and keys not in ordered_key_sets and dependencies_met:
                chain.append(keys)
                pending.remove(keys)
        coarsest_first = (key for keys in reversed(chain) for key in sorted(keys))
        sort_keys = list(dict.fromkeys([*anchor_keys, *coarsest_first]))
        yield from (sort_keys[: len(keys)] for keys in chain)


def _keys_with_value(spec: FeatureSpec) -> frozenset[str]:
    return frozenset([*spec.keys, spec.value])


def _window_columns(
    keys: Sequence[str], specs: Sequence[FeatureSpec], cuts: Cuts, event_time: Column
) -> dict[str, Column]:
    """Build a key set's features and first-occurrence flags, evaluated in one window operator."""
    matching_specs = [spec for spec in specs if set(spec.keys) == set(keys)]
    distinct_specs = [
        spec
        for spec in specs
        if spec.op == "uniq" and _keys_with_value(spec) == set(keys)
    ]
    window = Window.partitionBy(*cuts.keys, SLICE, *keys[len(cuts.keys) :])
    if any(spec.op in ORDERED_OPS for spec in matching_specs):
        # Summary rows have a null timestamp. Sort them last so they don't affect row numbers or gaps.
        window = window.orderBy(*map(asc_nulls_last, cuts.order))
    elif distinct_specs:
        window = window.orderBy(SLICE)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    columns = {
        s.name: (row_number().over(window) == 1) & isnotnull(s.value)
        for s in distinct_specs
    }
    for spec in matching_specs:
        slice_value = _compute_within_slice(spec, window, unbounded_window, event_time)
        columns[spec.name] = (
            _combine_across_slices(spec, slice_value, unbounded_window, event_time)
            if cuts.points
            else slice_value
        )
    return columns


def _compute_within_slice(
    spec: FeatureSpec,
    ordered_window: WindowSpec,
    unbounded_window: WindowSpec,
    event_time: Column,
) -> Column:
    match spec.op:
        case "before":
            return row_number().over(ordered_window).cast("long") - 1
        case "after":
            return count(event_time).over(unbounded_window) - row_number().over(
                ordered_window
            )
        case "next":
            return lead(event_time).over(ordered_window) - event_time
        case "prev":
            return event_time - lag(event_time).over(ordered_window)
        case "uniq" if spec.value in spec.keys:
            return lit(1).cast("long")
        case "uniq":
            return count_if(spec.name).over(unbounded_window)
        case "rows":
            return count(event_time).over(unbounded_window)
        case "count":
            return count(spec.value).over(unbounded_window)
        case "mean":
            return avg(spec.value).over(unbounded_window)
        case "var":
            return var_samp(spec.value).over(unbounded_window)
        case _:
            return sample_skewness(col(spec.value), unbounded_window)


def _combine_across_slices(
    spec: FeatureSpec,
    slice_value: Column,
    unbounded_window: WindowSpec,
    event_time: Column,
) -> Column:
    summary_value = F.max(f"{SUMMARY_COLUMN}.{spec.name}").over(unbounded_window)
    match spec.op:
        case "before" | "after":
            return slice_value + coalesce(summary_value, lit(0))
        case "next":
            return coalesce(slice_value, summary_value - event_time)
        case "prev":
            return coalesce(slice_value, event_time - summary_value)
        case _:
            return when(
                count(SUMMARY_COLUMN).over(unbounded_window) > 0, summary_value
            ).otherwise(slice_value)


def _repartition_by_slice(
    skewed_df: DataFrame, specs: Sequence[FeatureSpec], cuts: Cuts
) -> DataFrame:
    """Repartition the rows of skewed groups so that each slice is in a single partition.

    A scan packs files into tasks by compressed size, so a large table is repartitioned after the
    scan. It is not staged if the specs are all running counts or gaps, which read it only once.
    """
    sliced_df = cuts.assign(skewed_df)
    if needs_repartition(sliced_df, cuts.sliced_tasks):
        is_single_scan = all(spec.op in ORDERED_OPS for spec in specs)
        return repartition_if_large(
            sliced_df if is_single_scan else storage.stage(sliced_df),
            cuts.sliced_tasks,
            SLICE,
        )
    return storage.stage(sliced_df.repartition(SLICE))


def _build_slice_summaries(
    skewed_df: DataFrame, specs: Sequence[FeatureSpec], cuts: Cuts, time: str
) -> DataFrame:
    """Return one (keys, slice, summary) row per slice of each group that spans multiple slices."""
    if cuts.order[0] == time:
        first_time, last_time = F.min(time), F.max(time)
    else:
        first_time = min_by(time, struct(*cuts.order))
        last_time = max_by(time, struct(*cuts.order))
    grouping_sets = GroupingSets(specs)
    slice_stats_df = (
        grouping_sets.expand(skewed_df, map(grouping_sets.group, grouping_sets.sets))
        .groupBy(*grouping_sets.columns, SLICE)
        .agg(
            count("*").alias("rows"), first_time.alias("first"), last_time.alias("last")
        )
    )
    if unordered_specs := [spec for spec in specs if spec.op not in ORDERED_OPS]:
        totals_df = aggregate_grouping_sets(skewed_df, unordered_specs, grouping_sets)
        slice_stats_df = slice_stats_df.unionByName(totals_df, allowMissingColumns=True)

    cross_slice_window = Window.partitionBy(*grouping_sets.columns).orderBy(SLICE)
    unbounded_window = cross_slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_count = F.sum("rows").over(cross_slice_window)
    exprs_by_op = {
        "before": running_count - col("rows"),
        "after": F.sum("rows").over(unbounded_window) - running_count,
        "next": lead("first").over(cross_slice_window),
        "prev": lag("last").over(cross_slice_window),
    }

    def build_summary_field(spec: FeatureSpec) -> Column:
        value = (
            exprs_by_op[spec.op]
            if spec.op in ORDERED_OPS
            else F.max(spec.name).over(unbounded_window)
        )
        return when(grouping_sets.is_set(spec.keys), value).alias(spec.name)

    summaries_df = repartition_if_large(
        slice_stats_df, cuts.sliced_tasks, *grouping_sets.columns
    ).select(
        *grouping_sets.keys(grouping_sets.renamed),
        SLICE,
        struct(*map(build_summary_field, specs)).alias(SUMMARY_COLUMN),
        (col(SLICE).isNotNull() & (count(SLICE).over(unbounded_window) > 1)).alias(
            "_needed"
        ),
    )
    return summaries_df.filter("_needed").drop("_needed")
