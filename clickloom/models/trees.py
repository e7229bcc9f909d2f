"""Class-weighted gradient-boosted trees, trained on per-bin histograms over all clicks.

The clicks are binned once. Each tree level is then a single Spark aggregation over the binned
blocks, whose size depends only on the settings.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf

from clickloom import storage
from clickloom.functions.arrow import to_transposed_matrix
from clickloom.functions.constants import create_small_df
from clickloom.functions.pickling import PrePickledFunction
from clickloom.models.binning import BinnedClicks, Bins
from clickloom.models.blocks import (
    ROOT,
    LevelRequest,
    RoundSampling,
    Tree,
    add_steps,
    bin_sums,
    probability,
)
from clickloom.models.inputs import Encoding

# Differences in mean residual below this threshold are treated as rounding error.
MIN_DIFFERENCE = 1e-9


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. With ``patience``, ``rounds`` is an upper limit for early stopping.

    Rows are sampled per tree and columns per node.
    """

    rounds: int
    patience: int | None = None
    depth: int = 3
    rate: float = 0.2
    install_weight: float = 200.0
    min_leaf_rows: int = 100
    bins: int = 100
    row_sample: float = 0.7
    column_sample: float = 0.9
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted tree ensemble and the encoding of its inputs."""

    encoding: Encoding
    trees: Sequence[Tree]

    @classmethod
    def fit(
        cls, train: DataFrame, encoding: Encoding, settings: TreeSettings
    ) -> "BoostedTrees":
        """Fit ``settings.rounds`` trees on clicks with a unique click_id and a label."""
        return cls.fit_each(train, encoding, [encoding], settings)[0]

    @classmethod
    def fit_each(
        cls,
        train: DataFrame,
        shared_encoding: Encoding,
        encodings: Sequence[Encoding],
        settings: TreeSettings,
    ) -> list["BoostedTrees"]:
        """Fit one model per subset of the shared encoding, in the same passes over the data."""
        with Booster(train, shared_encoding, encodings, settings) as booster:
            trees_by_round = [booster.grow() for _ in range(settings.rounds)]
        return [
            cls(
                encoding,
                [
                    booster.bins.unbinned(trees[model_idx], encoding)
                    for trees in trees_by_round
                ],
            )
            for model_idx, encoding in enumerate(encodings)
        ]

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return len(self.trees)

    def probability(self) -> Column:
        """Return the install probability column for rows that are already encoded."""
        trees = self.trees
        input_cols = self.encoding.inputs

        def install_probability(rows: pa.Array) -> pa.Array:
            inputs = to_transposed_matrix(rows, len(input_cols))
            return pa.array(probability(add_steps(np.zeros(len(rows)), trees, inputs)))

        return arrow_udf(install_probability, "double")(array(*input_cols))

    def score(self, df: DataFrame, name: str = "score") -> DataFrame:
        """Add the predicted install probability as column ``name``."""
        return self.encoding.encode(df).select(
            *df.columns, self.probability().alias(name)
        )

    def split_counts(self) -> Counter:
        """Count the tree nodes that split on each predictor."""
        origins = self.encoding.origins
        return Counter(
            origins[input_idx] for tree in self.trees for _, input_idx, _ in tree.splits
        )

    def top_predictors(self, spark: SparkSession, limit: int = 10) -> DataFrame:
        """Return (place, feature, splits) for the top predictors by split count, then by name."""
        ranked = sorted(
            self.split_counts().items(), key=lambda entry: (-entry[1], entry[0])
        )
        rows = [(rank, *entry) for rank, entry in enumerate(ranked[:limit], start=1)]
        return create_small_df(spark, rows, "place int, feature string, splits bigint")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, the predictor order and the category lifts."""
        storage.write_json(spark, {"trees": list(self.trees)}, f"{path}/trees")
        self.encoding.save(spark, path)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether :meth:`save` completed for this path."""
        return storage.is_complete(spark, f"{path}/encoding")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        """Load a model written by :meth:`save`."""
        saved = storage.read_json(spark, f"{path}/trees")
        return cls(Encoding.load(spark, path), [Tree(*tree) for tree in saved["trees"]])


class Booster(AbstractContextManager):
    """Trains trees on bin indices round by round, with one model per subset of an encoding.

    Trees fit the gradient of the weighted log loss, or take its Newton step if ``newton`` is set.
    Sampling depends only on the ids and the seed, and sums are exact, so training is deterministic
    regardless of cluster or partitioning.
    """

    def __init__(
        self,
        train: DataFrame,
        shared_encoding: Encoding,
        encodings: Sequence[Encoding],
        settings: TreeSettings,
        newton: bool = False,
    ):
        self.bins = Bins.fit(
            train, shared_encoding, settings.bins, settings.install_weight
        )
        self._inputs = [
            [shared_encoding.inputs.index(name) for name in encoding.inputs]
            for encoding in encodings
        ]
        self._clicks = BinnedClicks(train, self.bins, len(encodings), for_training=True)
        self._settings = settings
        self._newton = newton
        self._round = 0
        self._latest = []
        self._bin_sums = PrePickledFunction(partial(bin_sums, bins=settings.bins))
        # For each model, its canonical model: the first one with identical trees so far.
        self._twins = [0] * len(encodings)

    def __exit__(self, *error) -> None:
        self._clicks.__exit__(*error)

    def grow(self) -> list[Tree]:
        """Run one boosting round and return the new tree for each model."""
        if self._latest:
            self._clicks.add(*([tree] for tree in self._latest))
        settings = self._settings
        seed = [self._settings.seed % 2**64, self._round]
        sampling_salt = int(np.random.default_rng(seed).integers(2**32)) | 1
        sampling = RoundSampling(
            sampling_salt, settings.row_sample, settings.install_weight, self._newton
        )
        builders = [_Sapling(inputs, settings, seed) for inputs in self._inputs]
        while any(builder.wanted for builder in builders):
            self._branch(builders, sampling)
        self._latest = [builder.tree(self._scale()) for builder in builders]
        self._round += 1
        return self._latest

    def _branch(self, builders: Sequence["_Sapling"], sampling: RoundSampling) -> None:
        """Grow one level, computing histograms only once for models that are still identical."""
        requests = []
        for model_idx, (trees, leader) in enumerate(
            zip(self._clicks.pending, builders, strict=True)
        ):
            identical = [
                b
                for b, canonical in zip(builders, self._twins, strict=True)
                if canonical == model_idx
            ]
            input_tuples = dict.fromkeys(
                inputs for b in identical for inputs in zip(*b.wanted.values())
            )
            requests.append(
                LevelRequest(
                    trees, leader.splits, dict(zip(leader.wanted, zip(*input_tuples)))
                )
            )
        request_tuples = [(list(map(tuple, trees)), *rest) for trees, *rest in requests]
        histogram_fn = partial(
            self._bin_sums, levels=request_tuples, sampling=tuple(sampling)
        )
        histograms = iter(self._clicks.total(histogram_fn))
        by_model = [
            {pair: next(histograms) for pair in _node_input_pairs(req.inputs_by_node)}
            for req in requests
        ]
        for builder, canonical in zip(builders, self._twins, strict=True):
            builder.branch(
                map(by_model[canonical].get, _node_input_pairs(builder.wanted))
            )
        signatures = [
            (canonical, b.splits)
            for b, canonical in zip(builders, self._twins, strict=True)
        ]
        self._twins = list(map(signatures.index, signatures))

    def _scale(self) -> float:
        """Return the log odds per unit of leaf mean. Gradient step sizes match Spark ML's GBT."""
        if self._newton:
            return self._settings.rate
        return 8 * self._settings.rate if self._round else 4.0


class _Sapling:
    """Level-wise tree builder. ``wanted`` maps each pending node to the inputs to aggregate next."""

    def __init__(
        self, inputs: Sequence[int], settings: TreeSettings, seed: Sequence[int]
    ):
        self._inputs = inputs
        self._settings = settings
        self._seed = seed
        # If nodes sample most inputs anyway, derive the larger child by histogram subtraction.
        self._subtracts = settings.column_sample > 0.5
        self._parents, self._means = {}, {}
        self.splits, self.wanted = [], {ROOT: self._summed(ROOT)}

    def branch(self, histograms: Iterator[np.ndarray]) -> None:
        """Consume the histograms requested in ``wanted`` and split the nodes of this level."""
        by_node = {
            node: {i: next(histograms) for i in inputs}
            for node, inputs in self.wanted.items()
        }
        for node, parent in self._parents.items():
            by_node[node] = {i: parent[i] - by_node[node ^ 1][i] for i in parent}
        self.wanted, self._parents = {}, {}
        for node in sorted(by_node):
            self._split(node, by_node[node])

    def tree(self, scale: float) -> Tree:
        """Return the finished tree, with each step set to ``scale`` times the mean residual."""
        steps = [
            scale * self._means.get(node, 0.0) for node in range(max(self._means) + 1)
        ]
        return Tree(self.splits, steps)

    def _tried(self, node: int) -> list[int]:
        # One draw per input, so models that differ in their last input share the other draws.
        draws = np.random.default_rng([*self._seed, node]).random(len(self._inputs))
        sample_size = math.ceil(self._settings.column_sample * len(draws))
        return [self._inputs[idx] for idx in sorted(draws.argsort()[:sample_size])]

    def _summed(self, node: int) -> Sequence[int]:
        return self._inputs if self._subtracts else self._tried(node)

    def _split(self, node: int, histograms: dict[int, np.ndarray]) -> None:
        """Apply the split that most reduces weighted squared error, subject to ``min_leaf_rows``."""
        candidates = self._tried(node)
        depth = node.bit_length()
        left = np.stack(
            [histograms[input_idx] for input_idx in candidates], axis=1
        ).cumsum(axis=-1)
        totals = left[..., -1:]
        self._means[node] = float(totals[1, 0, 0] / max(totals[2, 0, 0], 1))
        counts, residuals, weights = np.stack([left, totals - left], axis=1).astype(
            float
        )
        means = residuals / np.maximum(weights, 1)
        mean_diff = abs(means[0] - means[1])
        has_min_rows = counts.min(axis=0) >= max(self._settings.min_leaf_rows, 1)
        gains = (
            weights[0]
            * weights[1]
            * mean_diff**2
            * (has_min_rows & (mean_diff > MIN_DIFFERENCE))
        )
        if not gains.any() or depth > self._settings.depth:
            return
        best_idx, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        self.splits.append((node, candidates[best_idx], int(split_bin)))
        children = [2 * node, 2 * node + 1]
        self._means.update(
            zip(children, means[:, best_idx, split_bin].tolist(), strict=True)
        )
        child_sizes = counts[:, best_idx, split_bin]
        if (
            depth == self._settings.depth
            or child_sizes.max() < 2 * self._settings.min_leaf_rows
        ):
            return
        if self._subtracts:
            self._parents[children.pop(child_sizes.argmax())] = histograms
        self.wanted |= {child: self._summed(child) for child in children}


def _node_input_pairs(
    inputs_by_node: dict[int, Sequence[int]],
) -> list[tuple[int, int]]:
    return [
        (node, input_idx)
        for node, inputs in inputs_by_node.items()
        for input_idx in inputs
    ]
