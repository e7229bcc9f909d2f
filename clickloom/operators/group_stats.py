"""Statistics over multiple grouping sets, with map-side aggregation before any shuffle."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, array, avg, col, count, expr, inline, when

from clickloom import storage
from clickloom.functions.keys import all_not_null, quoted
from clickloom.functions.statistics import sample_skewness, sample_variance
from clickloom.operators.specs import FeatureSpec

GROUPING_SET_COLUMN = "_key_set"


class GroupTable(NamedTuple):
    """Statistics for one grouping set, with one row per group, and the number of groups."""

    groups: DataFrame
    keys: tuple[str, ...]
    size: int


class GroupingSets:
    """Multiple groupings of one table, arranged so that a single aggregation computes them all.

    A group is identified by ``columns``: the index of its grouping set, followed by one column per
    key across all sets. Keys that are not part of the group's own set are null.
    """

    def __init__(self, specs: Iterable[FeatureSpec]):
        self.sets = list(dict.fromkeys(spec.keys for spec in specs))
        self.renamed = {key: f"_key_{key}" for keys in self.sets for key in keys}
        self.columns = [GROUPING_SET_COLUMN, *self.renamed.values()]

    def is_set(self, keys: tuple[str, ...]) -> Column:
        """Return a predicate that matches the groups of this grouping set."""
        return col(GROUPING_SET_COLUMN) == self.sets.index(keys)

    def group(self, keys: tuple[str, ...], *extra_fields: str) -> Column:
        """Return a row's group key for this grouping set as a struct, or null if any key is null."""
        fields = [
            f"{self.sets.index(keys)} AS {GROUPING_SET_COLUMN}",
            *_null_padded_fields(keys, self.renamed),
            *extra_fields,
        ]
        return when(all_not_null(keys), expr(f"struct({', '.join(fields)})"))

    def expand(self, df: DataFrame, groups: Iterable[Column]) -> DataFrame:
        """Explode each row into one row per group it belongs to."""
        return df.select("*", inline(array(*groups))).filter(
            col(GROUPING_SET_COLUMN).isNotNull()
        )

    def keys(self, names: Iterable[str]) -> list[Column]:
        """Return the key columns aliased to their original names."""
        return [col(self.renamed[name]).alias(name) for name in names]


def aggregate_grouping_sets(
    df: DataFrame, specs: Sequence[FeatureSpec], grouping_sets: GroupingSets
) -> DataFrame:
    """Return one row per group of each set, with a column per spec that is null for other sets."""
    distinct_specs = [spec for spec in specs if spec.op == "uniq"]
    stat_specs = [spec for spec in specs if spec.op != "uniq"]
    if not distinct_specs:
        return _aggregate_statistics(df, stat_specs, grouping_sets)
    if not stat_specs:
        return _aggregate_distinct_counts(df, distinct_specs, grouping_sets)
    combined = _aggregate_statistics(df, stat_specs, grouping_sets).unionByName(
        _aggregate_distinct_counts(df, distinct_specs, grouping_sets),
        allowMissingColumns=True,
    )
    agg_exprs = [any_value(spec.name, True).alias(spec.name) for spec in specs]
    return combined.groupBy(*grouping_sets.columns).agg(*agg_exprs)


def stage_group_tables(df: DataFrame, specs: Sequence[FeatureSpec]) -> list[GroupTable]:
    """Compute the specs in one job and return a staged table for each grouping set."""
    if not specs:
        return []
    grouping_sets = GroupingSets(specs)
    aggregated = storage.stage(aggregate_grouping_sets(df, specs, grouping_sets))
    group_counts = dict(aggregated.groupBy(GROUPING_SET_COLUMN).count().collect())
    tables = []
    for set_idx, keys in enumerate(grouping_sets.sets):
        names = [spec.name for spec in specs if spec.keys == keys]
        stats_df = aggregated.filter(grouping_sets.is_set(keys)).select(
            *grouping_sets.keys(keys), *names
        )
        tables.append(GroupTable(stats_df, keys, group_counts.get(set_idx, 0)))
    return tables


def _aggregate_expr(spec: FeatureSpec) -> Column:
    match spec.op:
        case "rows":
            return count("*")
        case "count":
            return count(spec.value)
        case "mean":
            return avg(spec.value)
        case "var":
            return sample_variance(col(spec.value))
        case "skew":
            return sample_skewness(col(spec.value))
        case _:
            return spec.aggregate()


def _aggregate_statistics(
    df: DataFrame, specs: Sequence[FeatureSpec], grouping_sets: GroupingSets
) -> DataFrame:
    groups = [
        grouping_sets.group(keys) for keys in dict.fromkeys(spec.keys for spec in specs)
    ]
    agg_exprs = [
        when(grouping_sets.is_set(s.keys), _aggregate_expr(s)).alias(s.name)
        for s in specs
    ]
    return (
        grouping_sets.expand(df, groups).groupBy(*grouping_sets.columns).agg(*agg_exprs)
    )


def _aggregate_distinct_counts(
    df: DataFrame, specs: Sequence[FeatureSpec], grouping_sets: GroupingSets
) -> DataFrame:
    """Count distinct values, deduplicating (group, value) first to spread hot keys across tasks."""
    value_aliases = {spec.value: f"_value_{spec.value}" for spec in specs}
    groups = [
        grouping_sets.group(
            spec.keys, *_null_padded_fields([spec.value], value_aliases)
        )
        for spec in specs
    ]
    # Keeping the sole value column lets Spark skip a shuffle if rows are already partitioned by it.
    partition_cols = list(value_aliases) if len(value_aliases) == 1 else []
    pairs = grouping_sets.expand(df, groups).select(
        *grouping_sets.columns, *value_aliases.values(), *partition_cols
    )
    agg_exprs = [
        when(grouping_sets.is_set(spec.keys), count(value_aliases[spec.value])).alias(
            spec.name
        )
        for spec in specs
    ]
    return pairs.distinct().groupBy(*grouping_sets.columns).agg(*agg_exprs)


def _null_padded_fields(kept: Sequence[str], aliases: dict[str, str]) -> list[str]:
    """Return a struct field per column in ``aliases``, set to null unless it is in ``kept``."""
    return [
        f"IF({name in kept}, {quoted(name)}, NULL) AS {quoted(alias)}"
        for name, alias in aliases.items()
    ]
