"""Exact Pearson, Spearman and Kendall correlations between model scores.

Each model pair is compared on the clicks that both scored. Pairs with no shared clicks are omitted.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    map_from_entries,
    struct,
)

from clickloom import storage
from clickloom.functions.keys import all_not_null
from clickloom.functions.statistics import correlation
from clickloom.operators.metrics import Pairs, explode_by_pair, get_pair_members
from clickloom.operators.ranking import average_rank, with_running_totals
from clickloom.operators.scores import model_columns, pivot_scores

PAIR_COLUMNS = ("a", "b")
MIN_BLOCK_ROWS = 8_192


def build_score_vectors(
    scores: DataFrame, pairs: Pairs, value: str = "score"
) -> DataFrame:
    """Return (click_id, scores), where the array holds a score or null per model in ``pairs``."""
    models = get_pair_members(pairs)
    pivoted = pivot_scores(scores, models, value=value, complete=False)
    vector = array(*model_columns(models)).cast("array<double>")
    return pivoted.select("click_id", vector.alias("scores"))


def get_paired_scores(vectors: DataFrame, pairs: Pairs) -> DataFrame:
    """Return each pair's scores as ``x`` and ``y`` for the clicks that both models scored."""
    points = explode_by_pair(vectors, pairs).selectExpr(
        "*", "scores[i] AS x", "scores[j] AS y"
    )
    return points.where(all_not_null(["x", "y"])).select(
        *PAIR_COLUMNS, "click_id", "x", "y"
    )


def compute_score_ranks(vectors: DataFrame, pairs: Pairs) -> DataFrame:
    """Return a map ``of`` per click, from each scoring model to ``score``, ``tied`` and ``ranks``.

    A rank depends on which clicks the partner model scored. Each model is still sorted only once:
    a running count per partner yields the ranks for all of its pairs. Pairing a model with itself
    gives the rank among all of its scores, and ``tied`` counts those equal to this score.
    """
    partner_cols = [f"_partner_{j}" for j in range(len(get_pair_members(pairs)))]
    exploded = vectors.selectExpr(
        "click_id",
        "posexplode(scores) AS (model, score)",
        *[
            f"int(scores[{j}] IS NOT NULL) AS {name}"
            for j, name in enumerate(partner_cols)
        ],
    ).where(col("score").isNotNull())
    ranked = with_running_totals(
        exploded, ["model"], ["score"], partner_cols, ["click_id"]
    )
    ranks = array(*map(average_rank, partner_cols)).cast("array<double>").alias("ranks")
    tie_count = array(*[f"{name}_tied" for name in partner_cols]).cast("array<long>")[
        col("model")
    ]
    # A click has at most one entry per model.
    entries = collect_list(
        struct("model", struct("score", tie_count.alias("tied"), ranks))
    )
    return (
        ranked.groupBy("click_id")
        .agg(map_from_entries(entries).alias("of"))
        .select("of")
    )


def pearson_and_spearman(ranked: DataFrame, pairs: Pairs) -> DataFrame:
    """Compute both correlations and the shared click count (``pairs``) for each model pair.

    ``ranked`` is the output of :func:`compute_score_ranks`.
    """
    points = _get_shared_clicks(ranked, pairs).selectExpr(
        *PAIR_COLUMNS, "x", "y", "of[i].ranks[j] AS rank_x", "of[j].ranks[i] AS rank_y"
    )
    return points.groupBy(*PAIR_COLUMNS).agg(
        count("*").alias("pairs"),
        correlation(col("x"), col("y")).alias("pearson"),
        correlation(col("rank_x"), col("rank_y")).alias("spearman"),
    )


def kendall_tau(
    ranked: DataFrame, pairs: Pairs, block_rows: int | None = None
) -> DataFrame:
    """Compute tau-b as ``kendall`` for each model pair, or null if either side is constant.

    ``ranked`` is the materialized output of :func:`compute_score_ranks`.
    """
    points = _get_shared_clicks(ranked, pairs)
    click_count = ranked.count()
    # Scaling the block size with sqrt(n) keeps both each block and the grid of blocks small.
    block_rows = block_rows or max(MIN_BLOCK_ROWS, 4 * math.isqrt(click_count))
    discordant = _count_discordant_pairs(
        points, block_rows, blocks=click_count // block_rows + 1
    )
    tau = expr(
        "try_divide(double(total - tied_x - tied_y + tied_both - 2 * discordant),"
        " sqrt(double(total - tied_x) * double(total - tied_y)))"
    )
    return (
        _count_ties(points)
        .join(discordant, list(PAIR_COLUMNS))
        .select(*PAIR_COLUMNS, tau.alias("kendall"))
    )


def count_inversions(values: np.ndarray) -> int:
    """Count the pairs ``i < j`` with ``values[i] > values[j]`` in O(n log n) time."""
    width = 1 << max(len(values) - 1, 0).bit_length()
    # A permutation has as many inversions as its inverse; ascending padding adds none.
    runs = np.concatenate(
        [np.argsort(values, kind="stable"), np.arange(len(values), width)]
    )
    inversions = 0
    while width > 1:
        runs = runs.reshape(-1, width)
        width //= 2
        is_upper = (runs & width) != 0
        inversions += int(is_upper.cumsum(axis=1)[~is_upper].sum())
        runs = np.concatenate([runs[~is_upper], runs[is_upper]])
    return inversions


def _get_shared_clicks(ranked: DataFrame, pairs: Pairs) -> DataFrame:
    shared = explode_by_pair(ranked, pairs).where(
        "of[i] IS NOT NULL AND of[j] IS NOT NULL"
    )
    return shared.selectExpr("*", "of[i].score AS x", "of[j].score AS y")


def _count_ties(points: DataFrame) -> DataFrame:
    """Count the total click pairs and those tied in x, y and both, for each model pair."""
    ties = points.groupingSets(
        [
            PAIR_COLUMNS,
            (*PAIR_COLUMNS, "x"),
            (*PAIR_COLUMNS, "y"),
            (*PAIR_COLUMNS, "x", "y"),
        ],
        *PAIR_COLUMNS,
        "x",
        "y",
    ).agg(count("*").cast("decimal(15,0)").alias("n"))
    conditions = {
        "total": "x IS NULL AND y IS NULL",
        "tied_x": "x IS NOT NULL AND y IS NULL",
        "tied_y": "x IS NULL AND y IS NOT NULL",
        "tied_both": "x IS NOT NULL AND y IS NOT NULL",
    }
    agg_exprs = [
        f"sum(n * (n - 1) * 0.5) FILTER (WHERE {cond}) AS {name}"
        for name, cond in conditions.items()
    ]
    return ties.groupBy(*PAIR_COLUMNS).agg(*map(expr, agg_exprs))


def _count_discordant_pairs(
    points: DataFrame, block_rows: int, blocks: int
) -> DataFrame:
    """Count the click pairs that x and y order differently, without enumerating them.

    Both axes are partitioned into blocks by each model's own ranks, so equal scores share a block.
    Two clicks share an x block, only a y block, or neither. The first two cases are counted within
    each block, and the last from the grid of counts. A score with enough ties to fill two blocks
    gets a dedicated block with no discordant pairs, so its clicks are only counted and never
    collected into one task.
    """
    with_blocks = points.selectExpr(
        *PAIR_COLUMNS,
        "x",
        "y",
        f"bigint(of[i].ranks[i]) DIV {block_rows} AS x_block",
        f"bigint(of[j].ranks[j]) DIV {block_rows} AS y_block",
        f"of[i].tied >= {2 * block_rows} AS x_alone",
        f"of[j].tied >= {2 * block_rows} AS y_alone",
    )
    cell_keys = (*PAIR_COLUMNS, "x_block", "y_block")
    regular_rows = with_blocks.where("NOT x_alone").selectExpr(
        *cell_keys, "1L AS n", "x", "y"
    )
    heavy_tie_counts = (
        with_blocks.where("x_alone")
        .groupBy(*cell_keys)
        .count()
        .selectExpr("*", "0D", "0D")
    )
    y_rows = with_blocks.where("NOT y_alone").select(*cell_keys, "y")

    def aggregate_x_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        cell_counts = np.bincount(block.y_block, block.n, minlength=blocks).astype(
            np.int64
        )
        inversions = np.zeros(blocks, dtype=np.int64)
        inversions[0] = count_inversions(block.sort_values(["x", "y"]).y.to_numpy())
        columns = [
            *key,
            np.arange(blocks),
            cell_counts,
            cell_counts.sum() - cell_counts.cumsum(),
            inversions,
        ]
        return pd.DataFrame(dict(enumerate(columns)))

    def aggregate_y_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        inversions = count_inversions(
            block.sort_values(["y", "x_block"]).x_block.to_numpy()
        )
        return pd.DataFrame([(*key, inversions)])

    x_rows = regular_rows.union(heavy_tie_counts)
    grid = x_rows.groupBy(*PAIR_COLUMNS, "x_block").applyInPandas(
        aggregate_x_block,
        "a string, b string, x_block long, y_block long, n long, above long, inside long",
    )
    y_discordant = y_rows.groupBy(*PAIR_COLUMNS, "y_block").applyInPandas(
        aggregate_y_block, "a string, b string, y_block long, discordant long"
    )
    window = Window.partitionBy(*PAIR_COLUMNS, "y_block").orderBy("x_block")
    above_left = F.sum("above").over(window) - col("above")
    grid_discordant = col("inside") + col("n").cast("decimal(15,0)") * above_left
    subtotals = grid.select(
        *PAIR_COLUMNS, "y_block", grid_discordant.alias("discordant")
    ).unionByName(y_discordant)
    return subtotals.groupBy(*PAIR_COLUMNS).agg(F.sum("discordant").alias("discordant"))
