"""Approximate metrics computed from bounded-size summaries, each with a known error.

Scores are bucketed by approximate quantiles, and the buckets are counted exactly. Each quantile
value gets its own bucket, so heavy ties add no error, and any other bucket holds at most
``1 / QUANTILES + 2 / ACCURACY`` of its group. Grouping keys must have low cardinality, e.g. model.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
)

from clickloom import storage
from clickloom.functions.constants import MAX_CATALOGUE_ROWS
from clickloom.operators import specs
from clickloom.operators.correlation import (
    PAIR_COLUMNS,
    kendall_tau,
    get_paired_scores,
    compute_score_ranks,
    build_score_vectors,
)
from clickloom.operators.metrics import Pairs, ks_distances, roc_auc
from clickloom.operators.ranking import join_slice_totals, slice_totals
from clickloom.operators.slices import SLICE, Cuts
from clickloom.sources.tables import LABEL

QUANTILES = 700
ACCURACY = 10_000
KENDALL_TOLERANCE = 0.01

# 2^13 registers: at most 8 KB per group, for a standard error of about 1.2%.
SKETCH_LOG_REGISTERS = 13


def approx_distinct_spec(value: str, *keys: str) -> specs.FeatureSpec:
    """Return a HyperLogLog distinct-count feature spec with the same name as the exact one."""
    return specs.custom(
        specs.count_distinct(value, *keys).name,
        lambda: hll_sketch_estimate(hll_sketch_agg(value, SKETCH_LOG_REGISTERS)),
        *keys,
    )


def quantile_cuts(scores: DataFrame, keys: Sequence[str]) -> Cuts:
    """Compute cut points at ``QUANTILES`` approximate quantiles of each group's non-null scores."""
    probabilities = ", ".join(f"{i / QUANTILES!r}D" for i in range(QUANTILES + 1))
    quantiles = expr(f"percentile_approx(score, array({probabilities}), {ACCURACY})")
    grouped = scores.where(col("score").isNotNull()).groupBy(*keys)
    quantiles_df = grouped.agg(array_distinct(quantiles).alias("quantiles")).limit(
        MAX_CATALOGUE_ROWS + 1
    )
    cuts = Cuts.at(
        quantiles_df.withColumn("score", explode("quantiles")), keys, ["score"]
    )
    if len(cuts.per_group()) > MAX_CATALOGUE_ROWS:
        raise ValueError(
            f"more than {MAX_CATALOGUE_ROWS} groups; use the exact operators"
        )
    return cuts


def with_approx_rank_share(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``rank_share`` to within 0.001 using each bucket's midrank, without shuffling rows."""
    cuts = quantile_cuts(scores, keys)
    bucketed = cuts.assign(scores)
    counts = {"scored": count("score"), "rows": count("*")}
    preceding_count, bucket_count, _ = slice_totals("scored")
    _, _, group_rows = slice_totals("rows")
    rank_share = when(
        col("score").isNotNull(),
        (preceding_count + (bucket_count + 1) / 2) / group_rows,
    )
    with_totals = join_slice_totals(bucketed, bucketed, cuts, counts)
    return with_totals.select(*scores.columns, rank_share.alias("rank_share"))


def approx_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate :func:`roc_auc` to within 0.001, with exact class counts.

    Only pairs within the same bucket add error, one half each. Bucketing by the quantiles of the
    positive class bounds the fraction of such pairs for any score distribution.
    """
    cuts = quantile_cuts(scores.where(col(LABEL) == 1), keys)
    return roc_auc(_bucketize_scores(scores, cuts), keys)


def approx_ks(scores: DataFrame, pairs: Pairs, cuts: Cuts) -> DataFrame:
    """Approximate :func:`ks_distances` between models to within one bucket of per-model ``cuts``."""
    return ks_distances(_bucketize_scores(scores, cuts.pooled()), "model", pairs)


def approx_kendall(scores: DataFrame, pairs: Pairs, cuts: Cuts) -> DataFrame:
    """Compute exact ``pairs``, and ``kendall`` to within ``KENDALL_TOLERANCE``, per model pair.

    The contingency table of bucket counts also bounds the error. A pair whose shared clicks are
    concentrated in too few buckets to meet the tolerance falls back to the exact computation.
    """
    points = get_paired_scores(
        build_score_vectors(_bucketize_scores(scores, cuts), pairs), pairs
    )
    grids = (
        points.groupBy(*PAIR_COLUMNS, "x", "y")
        .agg(count("*").alias("n"))
        .groupBy(*PAIR_COLUMNS)
    )
    schema = "a string, b string, pairs long, kendall double, error double"
    estimates = storage.stage(grids.applyInPandas(_kendall_tau_from_grid, schema))

    exceeds_tolerance = col("error") > KENDALL_TOLERANCE
    result = estimates.where(~exceeds_tolerance).drop("error")
    if fallback_pairs := [
        (row.a, row.b) for row in estimates.where(exceeds_tolerance).collect()
    ]:
        vectors = storage.stage(build_score_vectors(scores, fallback_pairs))
        exact = kendall_tau(
            storage.stage(compute_score_ranks(vectors, fallback_pairs)), fallback_pairs
        )
        result = result.unionByName(
            estimates.select(*PAIR_COLUMNS, "pairs").join(exact, list(PAIR_COLUMNS))
        )
    return result


def _bucketize_scores(scores: DataFrame, cuts: Cuts) -> DataFrame:
    bucket = when(col("score").isNotNull(), col(SLICE))
    return cuts.assign(scores).withColumn("score", bucket).drop(SLICE)


def _kendall_tau_from_grid(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Compute tau-b from a grid of bucket counts, with a bound on its error from the exact tau-b."""
    x_buckets, x = np.unique(cells.x, return_inverse=True)
    y_buckets, y = np.unique(cells.y, return_inverse=True)
    grid = np.zeros((len(x_buckets), len(y_buckets)))
    grid[x, y] = cells.n

    def count_pairs(counts: np.ndarray) -> float:
        return float((counts * (counts - 1)).sum() / 2)

    def bound_untied_pairs(
        grid: np.ndarray, is_exact_row: np.ndarray, is_exact_col: np.ndarray
    ) -> tuple:
        """Return the min and max untied pair counts on the row axis, and the count of unknown order."""
        row_totals = grid.sum(axis=1)
        min_untied = count_pairs(grid.sum()) - count_pairs(row_totals)
        ambiguous = count_pairs(row_totals[~is_exact_row])
        return (
            min_untied,
            min_untied + ambiguous,
            ambiguous - count_pairs(grid[~is_exact_row][:, is_exact_col]),
        )

    preceding = grid.cumsum(axis=0) - grid
    cumulative = preceding.cumsum(axis=1)
    net_concordant = (
        grid * ((cumulative - preceding) - (cumulative[:, -1:] - cumulative))
    ).sum()
    min_untied_x, max_untied_x, unknown_x = bound_untied_pairs(
        grid, x_buckets % 2 == 1, y_buckets % 2 == 1
    )
    min_untied_y, max_untied_y, unknown_y = bound_untied_pairs(
        grid.T, y_buckets % 2 == 1, x_buckets % 2 == 1
    )
    min_denom = np.sqrt(min_untied_x * min_untied_y)
    max_denom = np.sqrt(max_untied_x * max_untied_y)
    if min_denom == 0:
        tau = None
        error = 0.0 if max_denom == 0 else np.inf
    else:
        tau = np.clip(net_concordant / min_denom, -1, 1)
        error = (unknown_x + unknown_y) / min_denom + abs(tau) * (
            1 - min_denom / max_denom
        )
    return pd.DataFrame([(*key, cells.n.sum(), tau, error)])
