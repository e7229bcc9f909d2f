"""Feature binning of labelled clicks into distributed blocks, cached for iterative training."""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from clickloom import storage
from clickloom.functions.arrow import to_transposed_matrix, coalesce_batches
from clickloom.functions.pickling import PrePickledFunction
from clickloom.models.blocks import (
    Block,
    Tree,
    half_wins,
    joined,
    compute_margin,
    of_class,
    scores_by_round,
    task_total,
)
from clickloom.models.inputs import Encoding, class_weight
from clickloom.models.stopping_metrics import AUC, Metric
from clickloom.sources.tables import LABEL

EDGE_SAMPLE_ROWS = 65_536
MIN_PARTITION_ROWS = 100_000
MAX_PARTITION_ROWS = 2_000_000

# Every pass waits for its largest partition, so clicks are shuffled in small packs to limit skew.
# Each task then merges its packs into blocks big enough that even deep nodes have enough rows to
# aggregate two features at once.
PACK_ROWS = 10_000
BLOCK_ROWS = 240_000
BLOCK_BYTES = 32 * 2**20

# Above this many tasks, partial sums are tree-aggregated on the executors first.
MERGED_AT_ONCE = 64

# Margins are materialised once the pending trees reach this many splits, bounding work per pass.
MAX_PENDING_SPLITS = 64
STORES_PER_CHECKPOINT = 16

# Number of boosting rounds whose scores are passed to a metric at a time.
ROUNDS_PER_STAGE = 16

# Up to this many partitions of positives (installs), computing the AUC from a Cartesian product
# with the partitions of negatives is cheaper than ranking all scores.
MAX_PAIRED_PARTITIONS = 32


@dataclass(frozen=True)
class Bins:
    """Ascending candidate split thresholds for each feature of an encoding."""

    encoding: Encoding
    edges: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls, train: DataFrame, encoding: Encoding, count: int, install_weight: float
    ) -> "Bins":
        """Fit up to ``count`` class-weighted quantile bins on rows sampled by click id hash."""
        if not (num_rows := train.count()):
            raise ValueError("there are no clicks to learn from")
        in_sample = (
            pmod(xxhash64("click_id", lit("edges")), lit(num_rows)) < EDGE_SAMPLE_ROWS
        )
        sample = encoding.encode(train.filter(in_sample), for_training=True)
        table = sample.select(class_weight(install_weight), *encoding.inputs).toArrow()
        weights, *features = (column.to_numpy() for column in table.columns)
        return cls(
            encoding,
            [_compute_bin_edges(values, weights, count) for values in features],
        )

    def unbinned(self, tree: Tree, encoding: Encoding) -> Tree:
        """Convert a tree's bin indices to thresholds and reindex its features for ``encoding``.

        The features of ``encoding`` must be a subset of those of ``self.encoding``.
        """
        source_names = self.encoding.inputs
        target_names = encoding.inputs
        splits = [
            (
                node,
                target_names.index(source_names[feature]),
                float(self.edges[feature][last_bin]),
            )
            for node, feature, last_bin in tree.splits
        ]
        return Tree(splits, tree.steps)


class BinnedClicks(AbstractContextManager):
    """Binned clicks with each model's log odds: materialised margins plus ``pending`` trees.

    The blocks are cached and checkpointed. Exiting the context removes the cache and checkpoints.
    """

    def __init__(
        self,
        clicks: DataFrame,
        bins: Bins,
        num_models: int = 1,
        for_training: bool = False,
    ):
        self.pending: list[list[Tree]] = [[] for _ in range(num_models)]
        self._spark = clicks.sparkSession
        self._rows = clicks.count()
        self._stores = 0
        self._task_total = PrePickledFunction(task_total)
        encoded = bins.encoding.encode(clicks, for_training).select(
            col(LABEL), F.hash("click_id"), array(*bins.encoding.inputs).alias("inputs")
        )
        packed = encoded.mapInArrow(
            partial(_pack_batches, edges=bins.edges), "block binary"
        )
        repartitioned = packed.repartition(self._partitions())
        self._checkpoint = ExitStack()
        self._outdated = ExitStack()
        checkpointed = self._checkpoint.enter_context(
            storage.checkpointed(repartitioned)
        )
        packs = checkpointed.rdd.map(lambda row: pickle.loads(row.block))
        block_rows = min(BLOCK_BYTES // (len(bins.edges) + 8 * num_models), BLOCK_ROWS)
        self._blocks = _persist_blocks(
            packs.mapPartitions(partial(joined, clicks=block_rows))
        )

    def __exit__(self, *error) -> None:
        self._blocks.unpersist()
        self._outdated.close()
        self._checkpoint.close()

    def total(self, sums: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Apply ``sums`` to every block and sum the resulting arrays."""
        with self._outdated:
            return self._total(self._blocks, sums)

    def add(self, *trees_by_model: Sequence[Tree]) -> None:
        """Append trees to each model.

        Margins due for an update are materialised by the next pass. The old blocks stay cached
        until then.
        """
        self._outdated.close()
        pending = [
            [*old, *new] for old, new in zip(self.pending, trees_by_model, strict=True)
        ]
        self.pending = pending
        if all(
            sum(len(t.splits) or 1 for t in trees) < MAX_PENDING_SPLITS
            for trees in pending
        ):
            return

        def update_margins(block: Block) -> Block:
            margins = [
                compute_margin(block, trees, model)
                for model, trees in enumerate(pending)
            ]
            return block | {"margins": np.array(margins)}

        self._stores += 1
        self._outdated.callback(self._blocks.unpersist)
        self._blocks, self.pending = _persist_blocks(
            self._blocks.map(update_margins)
        ), [[] for _ in pending]
        if not self._stores % STORES_PER_CHECKPOINT:
            with self._outdated, self._checkpoint.pop_all():
                self._checkpoint.enter_context(
                    storage.checkpointed_rdd(self._spark, self._blocks)
                )

    def measure(self, trees: Sequence[Tree], metric: Metric) -> list[float | None]:
        """Append trees and return the metric after each one. Requires a single model."""
        if (
            metric.measure is AUC.measure
            and self._install_partitions <= MAX_PAIRED_PARTITIONS
        ):
            history = self._paired_aucs(trees)
            self.add(trees)
            return history
        if metric.sums and self._rows:
            history = self._means(trees, metric.sums)
            self.add(trees)
            return history
        history = []
        for start in range(0, len(trees), ROUNDS_PER_STAGE):
            stage_trees = trees[start : start + ROUNDS_PER_STAGE]
            with storage.short_lived_stages():
                metric_by_round = dict(
                    metric.measure(self._scores(stage_trees)).collect()
                )
            history += [
                metric_by_round.get(round_idx) for round_idx in range(len(stage_trees))
            ]
            self.add(stage_trees)
        return history

    def _total(self, items: RDD, sums: Callable) -> np.ndarray:
        task_sums = items.mapPartitionsWithIndex(partial(self._task_total, sums))
        if (num_tasks := items.getNumPartitions()) <= MERGED_AT_ONCE:
            return sum(task_sums.collect())
        return task_sums.treeAggregate(
            0, np.add, np.add, math.ceil(math.log(num_tasks, MERGED_AT_ONCE))
        )

    def _partitions(self) -> int:
        """Choose a partition count for the fewest full task waves, as each tree level is a job."""
        cores = self._spark.sparkContext.defaultParallelism
        waves = math.ceil(self._rows / (cores * MAX_PARTITION_ROWS))
        return max(min(self._rows // MIN_PARTITION_ROWS, waves * cores), 1)

    @cached_property
    def _installs(self) -> int:
        return int(self.total(lambda block: block["installs"].sum()))

    @property
    def _install_partitions(self) -> int:
        return math.ceil(self._installs / MAX_PARTITION_ROWS)

    def _paired_aucs(self, trees: Sequence[Tree]) -> list[float | None]:
        """Compute the exact AUC for every round with a single shuffle of the rare positives."""
        if not (num_pairs := self._installs * (self._rows - self._installs)):
            return [None] * len(trees)
        negatives, positives = (
            self._blocks.map(partial(of_class, installs=c)) for c in (False, True)
        )
        positives = positives.repartition(self._install_partitions)
        block_pairs = negatives.mapPartitions(joined).cartesian(
            positives.mapPartitions(joined)
        )
        counts = self._total(
            block_pairs, partial(half_wins, taken=self.pending[0], new=trees)
        )
        return [int(count) / (2 * num_pairs) for count in counts]

    def _means(self, trees: Sequence[Tree], sums: Callable) -> list[float | None]:
        """Compute a weighted mean metric after each tree in a single pass."""
        pending_trees = self.pending[0]

        def sum_by_round(block: Block) -> np.ndarray:
            round_scores = scores_by_round(block, pending_trees, trees)
            return np.array(
                [sums(block["installs"], scores) for scores in round_scores]
            )

        return [
            float(total / weight) if weight else None
            for total, weight in self.total(sum_by_round)
        ]

    def _scores(self, trees: Sequence[Tree]) -> DataFrame:
        """Return (round, label, score) for every click after each tree. Rounds are zero-based."""
        pending_trees = self.pending[0]

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                pickle.loads(cell.as_py()) for batch in batches for cell in batch[0]
            ):
                labels = block["installs"].astype(np.int32)
                for round_idx, scores in enumerate(
                    scores_by_round(block, pending_trees, trees)
                ):
                    rounds = np.full_like(labels, round_idx)
                    yield pa.record_batch(
                        {"round": rounds, LABEL: labels, "score": scores}
                    )

        rows = self._blocks.map(lambda block: (pickle.dumps(block),))
        packed = self._spark.createDataFrame(rows, "block binary")
        return packed.mapInArrow(score_blocks, f"round int, {LABEL} int, score double")


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Return the midpoints between consecutive distinct values as bin edges.

    With more than ``count`` distinct values, keep only the midpoint after each weighted quantile.
    """
    distinct = np.unique(values[~np.isnan(values)])
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= count:
        return midpoints
    order = np.lexsort((weights, values))
    cum_weights = weights[order].cumsum()
    quantiles = values[order][
        cum_weights.searchsorted(cum_weights[-1] * np.arange(1, count) / count)
    ]
    return np.unique(midpoints.take(distinct.searchsorted(quantiles), mode="clip"))


def _pack_batches(
    batches: Iterator[pa.RecordBatch], edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin (label, hash, inputs) rows into packs (small pickled blocks), one per output row."""
    dtype = np.min_scalar_type(max(map(len, edges)))
    for table in coalesce_batches(batches, PACK_ROWS):
        labels, hashes = (column.to_numpy() for column in table.columns[:2])
        features = to_transposed_matrix(table["inputs"], len(edges))
        if not np.isin(labels, (0, 1)).all():
            raise ValueError(f"{LABEL} must be 0 or 1")
        bins = [
            bin_edges.searchsorted(values).astype(dtype)
            for bin_edges, values in zip(edges, features)
        ]
        block = {
            "bins": np.array(bins),
            "installs": labels == 1,
            "draws": hashes.astype(np.uint32),
        }
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _persist_blocks(blocks: RDD) -> RDD:
    """Persist blocks deserialized; the default storage level would decompress them every pass."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
