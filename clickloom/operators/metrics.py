"""Exact ROC AUC and Kolmogorov-Smirnov distances, computed from counts per distinct score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    posexplode,
    try_divide,
)

from clickloom import storage
from clickloom.functions.constants import struct_array_literal
from clickloom.operators.ranking import with_running_totals
from clickloom.sources.tables import LABEL

Pairs = Sequence[tuple[str, str]]


def roc_auc(
    rows: DataFrame,
    keys: Sequence[str] = (),
    score_col: str = "score",
    label_col: str = LABEL,
) -> DataFrame:
    """Return ``installs``, ``non_installs`` and the exact ``auc`` per group, counting ties as half.

    Rows with a null score or label are not counted. ``auc`` is null if a class is missing.
    """
    has_score = col(score_col).isNotNull()
    counts_df = rows.groupBy(*keys, score_col).agg(
        count_if(has_score & (col(label_col) == 1)).alias("installs"),
        count_if(has_score & (col(label_col) == 0)).alias("others"),
    )
    return auc_from_counts(counts_df, keys, score_col)


def auc_from_counts(
    counts_df: DataFrame, keys: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Compute :func:`roc_auc` from one row of ``installs`` and ``others`` per group and score."""
    totals_df = with_running_totals(
        storage.stage(counts_df), keys, [score_col], ["others"]
    )
    u_statistic = F.sum(col("installs") * (col("others_through") - col("others") / 2))
    return totals_df.groupBy(*keys).agg(
        F.sum("installs").alias("installs"),
        F.sum("others").alias("non_installs"),
        try_divide(
            u_statistic, F.sum("installs").cast("double") * F.sum("others")
        ).alias("auc"),
    )


@storage.short_lived_stages()
def auc_per_column(
    rows: DataFrame, scores: Sequence[Column | str]
) -> list[float | None]:
    """Compute the exact AUC of every score column in a single pass."""
    score_array = array(*scores).cast("array<double>")
    long_df = rows.select(LABEL, posexplode(score_array).alias("position", "score"))
    auc_by_position = dict(
        roc_auc(long_df, ["position"]).select("position", "auc").collect()
    )
    return [auc_by_position.get(position) for position in range(len(scores))]


def get_pair_members(pairs: Pairs) -> list[str]:
    """Return the sorted distinct names in the pairs."""
    return sorted({name for pair in pairs for name in pair})


def explode_by_pair(rows: DataFrame, pairs: Pairs) -> DataFrame:
    """Repeat each row per pair (``a``, ``b``), with indices (i, j) into :func:`get_pair_members`."""
    names = get_pair_members(pairs)
    indexed_pairs = [(a, b, names.index(a), names.index(b)) for a, b in pairs]
    return rows.select(
        "*",
        inline(struct_array_literal(indexed_pairs, "a string, b string, i int, j int")),
    )


def ks_distances(
    rows: DataFrame,
    sample_col: str,
    pairs: Pairs,
    keys: Sequence[str] = (),
    score_col: str = "score",
) -> DataFrame:
    """Return ``rows_a``, ``rows_b`` and ``ks`` per group and pair (a, b) of ``sample_col`` values.

    ``ks`` is the maximum distance between the empirical CDFs of the two samples' non-null scores,
    or null if either has none. All pairs are computed in a single pass over the sorted scores.
    """
    has_score = col(score_col).isNotNull()
    weights = {
        f"_sample_{i}": count_if(has_score & (col(sample_col) == name))
        for i, name in enumerate(get_pair_members(pairs))
    }
    counts_df = rows.groupBy(*keys, score_col).agg(
        F.count("*").alias("_rows"), *[count.alias(w) for w, count in weights.items()]
    )
    totals_df = with_running_totals(
        storage.stage(counts_df), keys, [score_col], list(weights)
    ).select(
        *keys,
        array(*[f"{w}_through" for w in weights]).cast("array<long>").alias("through"),
        array(*[f"{w}_total" for w in weights]).cast("array<long>").alias("total"),
    )
    cdf_distance = expr(
        "abs(try_divide(through[i], total[i]) - try_divide(through[j], total[j]))"
    )
    return (
        explode_by_pair(totals_df, pairs)
        .groupBy(*keys, "a", "b")
        .agg(
            F.max(expr("total[i]")).alias("rows_a"),
            F.max(expr("total[j]")).alias("rows_b"),
            F.max(cdf_distance).alias("ks"),
        )
    )
