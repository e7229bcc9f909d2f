"""NumPy kernels for gradient boosting, which each task applies to its own blocks of clicks.

A block is a dict of arrays whose last axis indexes its clicks: ``bins`` (one row per feature),
``installs`` (the labels), ``draws`` (a hash of each id) and, once trees have been applied,
``margins`` (one row of log odds per model).
"""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce
from math import ceil, inf, isqrt, prod
from typing import NamedTuple

import numpy as np

from clickloom.functions.memory import reuse_freed_memory

Block = dict[str, np.ndarray]
Inputs = Sequence[np.ndarray]
Amounts = Sequence[np.ndarray]

# Nodes are numbered as in a binary heap: the children of node n are 2n and 2n + 1.
ROOT = 1

# Caps the Newton step, which would otherwise be unbounded for a confidently wrong prediction.
MAX_STEP = 4.0

# Weights are quantized to integers up to this value. Their sums are then exact, and therefore
# order-independent, for up to eight billion clicks of the higher-weighted class.
WEIGHT_SCALE = 2**30

# A double represents every integer below this value exactly.
FLOAT64_EXACT_INT_LIMIT = 2**53


class Tree(NamedTuple):
    """A tree's (node, feature, threshold) splits, parents first, and each node's log-odds step.

    Feature values less than or equal to the threshold go left.
    """

    splits: Sequence[tuple[int, int, float]]
    steps: Sequence[float]


class RoundSampling(NamedTuple):
    """Row sampling and weighting for one round. ``shaker`` is a random odd 32-bit multiplier."""

    shaker: int
    row_sample: float
    install_weight: float
    newton: bool

    @property
    def class_weights(self) -> tuple[float, float]:
        """The scaled weights of the negative class and the positive (install) class."""
        scale = WEIGHT_SCALE / max(self.install_weight, 1)
        return scale, self.install_weight * scale


class LevelRequest(NamedTuple):
    """A model's histogram request for one tree level.

    Holds the trees added since its margins were stored, the splits of the tree being grown, and
    the candidate features for each node.
    """

    trees: Sequence[Tree]
    splits: Sequence[tuple[int, int, int]]
    inputs_by_node: dict[int, Sequence[int]]


def compute_leaf_masks(
    splits: Sequence[tuple[int, int, float]], inputs: Inputs, row_mask: np.ndarray
) -> dict[int, np.ndarray]:
    """Return a packed bitmask per leaf, marking the rows in ``row_mask`` that reach it."""
    masks = {ROOT: np.packbits(row_mask)}
    for node, feature, threshold in splits:
        parent = masks.pop(node)
        left = parent & np.packbits(inputs[feature] <= threshold)
        masks[2 * node], masks[2 * node + 1] = left, parent ^ left
    return masks


def add_steps(margin: np.ndarray, trees: Iterable[Tree], inputs: Inputs) -> np.ndarray:
    """Add the trees' leaf values to ``margin`` in place and return it."""
    all_rows = np.ones(len(margin), bool)
    for splits, steps in trees:
        nodes, masks = zip(
            *compute_leaf_masks(splits, inputs, all_rows).items(), strict=True
        )
        leaf_indices = _leaf_indices(masks[1:], len(margin))
        margin += _take_unchecked(
            np.array([steps[node] for node in nodes]), leaf_indices
        )
    return margin


def compute_margin(block: Block, trees: Iterable[Tree], model: int = 0) -> np.ndarray:
    """Return a model's stored log odds plus the leaf values of the additional ``trees``."""
    stored = (
        block["margins"][model].copy()
        if "margins" in block
        else np.zeros(len(block["draws"]))
    )
    return add_steps(stored, trees, block["bins"])


def probability(margin: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with the sigmoid function."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def scores_by_round(
    block: Block, taken: Iterable[Tree], new: Iterable[Tree]
) -> Iterator[np.ndarray]:
    """Apply the ``taken`` trees, then yield the install probabilities after each ``new`` tree."""
    margin = compute_margin(block, taken)
    return (probability(add_steps(margin, [tree], block["bins"])) for tree in new)


def bin_sums(
    block: Block, levels: Sequence[LevelRequest], sampling: RoundSampling, bins: int
) -> np.ndarray:
    """Compute count, residual and weight histograms for each requested node and feature, in order.

    Plain tuples are accepted in place of the named tuples, whose classes are slow to pickle.
    """
    sampling = RoundSampling(*sampling)
    sample_mask = block["draws"] * np.uint32(sampling.shaker) < int(
        sampling.row_sample * 2**32
    )
    histograms = []
    for model, (trees, splits, inputs_by_node) in enumerate(levels):
        if not inputs_by_node:
            continue
        leaf_masks, inputs = compute_leaf_masks(
            splits, block["bins"], sample_mask
        ), np.array([*inputs_by_node.values()])
        node_masks = [leaf_masks[node] for node in inputs_by_node]
        covers_all_rows = (
            sampling.row_sample >= 1 and len(node_masks) == len(leaf_masks) > 1
        )
        histogram_fn = (
            _histograms_across_nodes
            if covers_all_rows or len(node_masks) > inputs.shape[1]
            else _histograms_per_node
        )
        histograms.append(
            histogram_fn(
                _select_model(block, model), trees, node_masks, inputs, sampling, bins
            )
        )
    histograms = np.concatenate(histograms)
    if not sampling.newton:
        neg_weight, pos_weight = (
            max(ceil(weight), 1) for weight in sampling.class_weights
        )
        histograms[:, 2] = (
            neg_weight * histograms[:, 0] + (pos_weight - neg_weight) * histograms[:, 2]
        )
    return histograms


def add_up(total: np.ndarray | int, sums: np.ndarray) -> np.ndarray:
    """Add a block's sums to the task's running total."""
    _freeze_gc_once()
    reuse_freed_memory()
    return np.add(total, sums)


def task_total(
    sums: Callable, _partition: int, items: Iterable
) -> list[np.ndarray | int]:
    """Apply ``sums`` to every item in a partition and return the total as a single row."""
    return [reduce(add_up, map(sums, items), 0)]


def of_class(block: Block, installs: bool) -> Block:
    """Filter a block to the rows whose label equals ``installs``."""
    rows = np.flatnonzero(block["installs"] == installs)
    return {name: values.take(rows, axis=-1) for name, values in block.items()}


def joined(blocks: Iterable[Block], clicks: float = inf) -> Iterator[Block]:
    """Concatenate blocks into batches of at least ``clicks`` rows, or by default into one batch.

    The last batch may be smaller.
    """
    buffer = []
    for block in blocks:
        buffer.append(block)
        if sum(len(part["draws"]) for part in buffer) >= clicks:
            yield _concat_blocks(buffer)
            buffer = []
    if buffer:
        yield _concat_blocks(buffer)


def half_wins(
    pair: tuple[Block, Block], taken: Sequence[Tree], new: Sequence[Tree]
) -> np.ndarray:
    """Return twice the Mann-Whitney U statistic after each new tree.

    Each (negative, positive) pair of clicks counts 2 if the positive scores higher and 1 if tied.
    """
    counts = []
    for class_scores in zip(
        *(scores_by_round(block, taken, new) for block in pair), strict=True
    ):
        negatives, positives = map(np.sort, class_scores)
        counts.append(
            sum(
                negatives.searchsorted(positives, side).sum()
                for side in ("left", "right")
            )
        )
    return np.array(counts, np.int64)


@cache
def _freeze_gc_once() -> None:
    """Once per worker, exclude existing objects from the garbage collection after every task.

    Boosting runs hundreds of short tasks in a row, and each would wait for that collection.
    """
    gc.freeze()


def _concat_blocks(parts: Sequence[Block]) -> Block:
    return {
        name: np.concatenate([part[name] for part in parts], axis=-1)
        for name in parts[0]
    }


def _select_model(block: Block, model: int) -> Block:
    """Return the block with only the given model's margins."""
    return (
        block | {"margins": block["margins"][model : model + 1]}
        if "margins" in block
        else block
    )


def _part(block: Block, rows: np.ndarray, inputs: Iterable[int]) -> dict:
    """Select rows from a block, keeping ``bins`` only for the given features, keyed by index."""
    subset = {
        name: _take_unchecked(values, rows, axis=-1)
        for name, values in block.items()
        if name != "bins"
    }
    return subset | {
        "bins": {
            feature: _take_unchecked(block["bins"][feature], rows) for feature in inputs
        }
    }


def _leaf_indices(members: Sequence[np.ndarray], clicks: int) -> np.ndarray:
    """Return each row's 1-based leaf index, or 0 if it is in no mask. Built one bit at a time."""
    indices = np.zeros(clicks, np.min_scalar_type(len(members)))
    for bit in reversed(range(len(members).bit_length())):
        bit_plane = reduce(
            np.bitwise_or, [mask for i, mask in enumerate(members, 1) if i >> bit & 1]
        )
        indices += indices
        indices += np.unpackbits(bit_plane, count=clicks)
    return indices.astype(np.intp)


def _histograms_per_node(
    block: Block,
    trees: list[Tree],
    members: list,
    inputs: np.ndarray,
    sampling: RoundSampling,
    bins: int,
) -> np.ndarray:
    """Compute each node's histograms from only its rows. Suits few nodes with many features."""
    rows_by_node = [np.unpackbits(mask).view(bool).nonzero()[0] for mask in members]
    if len(rows_by_node[0]) < len(block["draws"]):
        required_features = {
            *inputs.flat,
            *(feature for splits, _ in trees for _, feature, _ in splits),
        }
        block = _part(block, np.concatenate(rows_by_node), required_features)
    row_stats = _compute_residuals(
        block["installs"], compute_margin(block, trees), sampling
    )
    histogram_fn = _sum_per_bin_packed if sampling.newton else _sum_per_bin
    node_slice, histograms = slice(0, 0), []
    for rows, features in zip(rows_by_node, inputs, strict=True):
        node_slice = slice(node_slice.stop, node_slice.stop + len(rows))
        columns = [block["bins"][feature][node_slice] for feature in features]
        histograms.extend(
            histogram_fn(columns, [stat[node_slice] for stat in row_stats], bins)
        )
    return np.array(histograms, np.int64)


def _histograms_across_nodes(
    block: Block,
    trees: list[Tree],
    members: list,
    inputs: np.ndarray,
    sampling: RoundSampling,
    bins: int,
) -> np.ndarray:
    """Compute histograms for all nodes at once. Suits many nodes with few features each.

    The first pass covers every node's first feature, the next their second feature, and so on.
    """
    margin = compute_margin(block, trees)
    leaf_indices = _leaf_indices(members, len(margin))
    row_indices = np.arange(len(margin))
    row_stats = _compute_residuals(block["installs"], margin, sampling)
    offsets = leaf_indices * bins
    histograms = np.empty((len(members), inputs.shape[1], 3, bins), np.int64)
    for slot, features in enumerate(inputs.T):
        cells = _take_unchecked(np.append(0, features) * len(row_indices), leaf_indices)
        cells += row_indices
        np.add(offsets, _take_unchecked(block["bins"], cells), out=cells)
        for stat_index, cell_sums in enumerate(
            _sum_per_cell(cells, *row_stats, (len(members) + 1) * bins)
        ):
            histograms[:, slot, stat_index] = cell_sums[bins:].reshape(-1, bins)
    return histograms.reshape(-1, 3, bins)


def _compute_residuals(
    installs: np.ndarray, margin: np.ndarray, sampling: RoundSampling
) -> Amounts:
    """Return the weighted log-loss residuals and, for a Newton step, the weighted Hessians.

    Without a Newton step the weights depend only on the class, so the labels are returned instead.
    """
    (neg_weight, pos_weight), residuals, hessians = (
        sampling.class_weights,
        probability(margin),
        installs,
    )
    np.subtract(installs, residuals, out=residuals)
    weights = np.where(installs, pos_weight, neg_weight)
    if sampling.newton:
        hessians = np.abs(residuals)
        hessians *= np.maximum(1 - hessians, 1 / MAX_STEP)
        hessians *= weights
        np.maximum(np.ceil(hessians, out=hessians), 1, out=hessians)
    residuals *= weights
    return np.rint(residuals, out=residuals), hessians


def _sum_per_cell(
    cells: np.ndarray, residuals: np.ndarray, weights: np.ndarray, size: int
) -> list:
    """Return the row count, residual sum and weight sum of each histogram cell.

    Boolean weights are install labels, which are fast to count because installs are rare.
    """
    weight_args = (
        (cells.compress(weights), None) if weights.dtype == bool else (cells, weights)
    )
    return [
        np.bincount(*args, size)
        for args in ((cells, None), (cells, residuals), weight_args)
    ]


def _sum_per_bin(
    inputs: Inputs, amounts: Amounts, bins: int, per_cell: Callable = _sum_per_cell
) -> Iterator[list]:
    """Yield the per-bin row counts and sums of ``amounts`` for each feature.

    With enough rows, features are paired into a 2D histogram that is then summed along each axis.
    """

    def build_histograms(values: np.ndarray, *shape: int) -> list[np.ndarray]:
        histograms = per_cell(values.astype(np.intp), *amounts, prod(shape))
        return [histogram.reshape(shape) for histogram in histograms]

    num_paired = len(inputs) // 2 * 2 if len(amounts[0]) >= 2 * bins**2 else 0
    for first, second in zip(
        inputs[:num_paired:2], inputs[1:num_paired:2], strict=True
    ):
        histograms = build_histograms(
            first.astype(np.min_scalar_type(bins**2)) * bins + second, bins, bins
        )
        yield from (
            [histogram.sum(axis) for histogram in histograms] for axis in (1, 0)
        )
    yield from (build_histograms(values, bins) for values in inputs[num_paired:])


def _sum_per_bin_packed(inputs: Inputs, amounts: Amounts, bins: int) -> np.ndarray:
    """Compute the histograms for a Newton step with one addition per row instead of three.

    Each row is packed into a complex number: the real part is its residual, and the imaginary part
    is its weight, scaled to leave the low-order digits for the count. Rows are processed in chunks
    if their total would lose precision.
    """
    residuals, weights = amounts
    radix = len(weights) + 1
    if overflow_factor := (int(weights.sum()) + 1) * radix // FLOAT64_EXACT_INT_LIMIT:
        chunks = (
            np.array_split(values, isqrt(overflow_factor) + 1)
            for values in (*amounts, *inputs)
        )
        return sum(
            _sum_per_bin_packed(chunk[2:], chunk[:2], bins)
            for chunk in zip(*chunks, strict=True)
        )
    packed = np.empty(len(weights), complex)
    packed.real, packed.imag = residuals, weights * radix + 1
    sums = np.concatenate([*_sum_per_bin(inputs, [packed], bins, _sum_per_cell_packed)])
    weight_sums, counts = np.divmod(sums.imag.astype(np.int64), radix)
    return np.stack([counts, sums.real.astype(np.int64), weight_sums], axis=1)


def _sum_per_cell_packed(cells: np.ndarray, packed: np.ndarray, size: int) -> list:
    sums = np.zeros(size, complex)
    np.add.at(sums, cells, packed)
    return [sums]


def _take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Return the values at indices known to be valid. Skipping bounds checks halves the runtime."""
    return values.take(indices, axis, mode="wrap")
