"""Compute a list of feature specs for every row of an event table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, try_divide, when

from clickloom.functions.keys import all_not_null
from clickloom.functions.time import SECONDS_PER_DAY
from clickloom.operators.group_stats import GroupTable, stage_group_tables
from clickloom.operators.group_windows import attach_group_windows
from clickloom.operators.lookups import left_join_lookup
from clickloom.operators.slices import find_cuts, repartition_by_size
from clickloom.operators.specs import ORDERED_OPS, FeatureSpec
from clickloom.session import run_concurrently
from clickloom.sources.tables import TIME_ORDER


def add_features(
    events: DataFrame,
    specs: Sequence[FeatureSpec],
    *,
    order: Sequence[str] = TIME_ORDER,
    time: str = "epoch_seconds",
    entity: str = "ip",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``events`` with one additional column per spec. No rows are added or dropped.

    ``order`` names non-null numeric columns that sort the events without ties, ``time`` is the
    non-null event time in Unix seconds, and ``entity`` is the high-cardinality key. Identical
    definitions are computed once, using one of three strategies:

    * all features keyed on the entity share one shuffle of the rows;
    * the remaining running counts and time gaps share a second shuffle;
    * the remaining statistics and custom aggregates are aggregated and joined back.

    ``events`` is scanned several times, so stage it first if it is expensive to compute. ``keep``
    limits which input columns are returned; Spark cannot prune the unused ones automatically.
    """
    keep = events.columns if keep is None else keep
    if not any(spec.aggregate for spec in specs):
        required_cols = {
            *keep,
            *order,
            time,
            *(name for s in specs for name in (*s.keys, s.value) if name),
        }
        required_cols = {name.lower() for name in required_cols}
        events = events.drop(
            *[name for name in events.columns if name.lower() not in required_cols]
        )
    measures = dict.fromkeys(spec.measure for spec in specs if spec.is_defined)
    measure_cols = {measure: f"_measure_{i}" for i, measure in enumerate(measures)}
    entity_specs = []
    ordered_specs = []
    join_specs = []
    for measure, column in measure_cols.items():
        if entity in measure.keys and measure.op != "custom":
            entity_specs.append(measure.named(column))
        else:
            (ordered_specs if measure.op in ORDERED_OPS else join_specs).append(
                measure.named(column)
            )

    row_count = events.count()
    # Run the pass with fewer features first to keep the rows narrow in both shuffles.
    window_passes = sorted(filter(None, [ordered_specs, entity_specs]), key=len)
    compute_cuts = partial(
        find_cuts,
        events,
        order=order,
        row_count=row_count,
        added_columns=len(measure_cols),
    )
    group_tables, *cuts_by_pass = run_concurrently(
        events.sparkSession,
        partial(_build_group_tables, events, join_specs, entity, row_count),
        *[
            partial(compute_cuts, _get_common_keys(pass_specs))
            for pass_specs in window_passes
        ],
    )
    enriched = events
    for pass_specs, cuts in zip(window_passes, cuts_by_pass, strict=True):
        enriched = attach_group_windows(enriched, pass_specs, events, cuts, time)
    for stats_df, keys, group_count in group_tables:
        enriched = left_join_lookup(
            enriched, stats_df, keys, table_rows=group_count, keys_like=events
        )

    features = [
        _finalize_feature(spec, measure_cols.get(spec.measure), time, row_count).alias(
            spec.name
        )
        for spec in specs
    ]
    return enriched.select(*keep, *features)


def add_numbered_features(
    events: DataFrame, specs: Sequence[FeatureSpec], keep: Sequence[str] | None = None
) -> tuple[DataFrame, list[str]]:
    """Add features with free-text names under safe aliases, and return the result and aliases."""
    aliased_specs = [spec.named(f"feature_{i}") for i, spec in enumerate(specs)]
    return add_features(events, aliased_specs, keep=keep), [
        spec.name for spec in aliased_specs
    ]


def _build_group_tables(
    events: DataFrame, specs: Sequence[FeatureSpec], entity: str, row_count: int
) -> list[GroupTable]:
    """Build the aggregate tables to join back to the events.

    Distinct counts of the entity track (group, entity) pairs, whose number grows with the event
    count, so a large table is repartitioned by the entity before computing them.
    """
    distinct_entity_specs = [
        spec for spec in specs if spec.op == "uniq" and spec.value == entity
    ]
    tables = stage_group_tables(
        events, [spec for spec in specs if spec not in distinct_entity_specs]
    )
    if distinct_entity_specs:
        repartitioned = repartition_by_size(
            events, row_count * len(distinct_entity_specs), entity
        )
        tables += stage_group_tables(repartitioned, distinct_entity_specs)
    return tables


def _get_common_keys(specs: Sequence[FeatureSpec]) -> list[str]:
    return [key for key in specs[0].keys if all(key in spec.keys for spec in specs)]


def _finalize_feature(
    spec: FeatureSpec, measure_column: str | None, time: str, row_count: int
) -> Column:
    """Derive the final feature column for a spec from its shared measure."""
    if measure_column is None:
        return lit(None).cast("double")
    value = col(measure_column)
    if spec.op == "freq":
        value = try_divide(value, lit(row_count))
    if spec.wrap_days:
        value = pmod(value, lit(SECONDS_PER_DAY))
    if spec.horizon is not None:
        value = coalesce(value, spec.horizon - col(time))
    return when(all_not_null(spec.keys), value)
