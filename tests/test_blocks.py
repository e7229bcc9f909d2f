"""Test that vectorized boosting steps match row-by-row tree traversal and use few passes."""

from unittest.mock import Mock

import numpy as np
import pytest

from clickloom.models import blocks
from clickloom.models.blocks import LevelRequest, RoundSampling, Tree

ROWS, INPUTS, BINS = 1003, 5, 8
SAMPLED_ROUND = RoundSampling(shaker=1, row_sample=0.75, install_weight=4, newton=False)


@pytest.fixture
def block():
    rng = np.random.default_rng(0)
    return {
        "bins": rng.integers(BINS, size=(INPUTS, ROWS), dtype=np.uint8),
        "installs": rng.random(ROWS) < 0.2,
        "draws": rng.integers(2**32, size=ROWS, dtype=np.uint32),
    }


def make_splits(nodes):
    return [(node, node % INPUTS, 2 + node % 3) for node in nodes]


def get_leaf_indices(block, splits):
    """Traverse the tree row by row and return each click's leaf index."""
    splits_by_node = {node: split for node, *split in splits}
    leaves = []
    for click in block["bins"].T.tolist():
        node = 1
        while node in splits_by_node:
            node = 2 * node + (click[splits_by_node[node][0]] > splits_by_node[node][1])
        leaves.append(node)
    return np.array(leaves)


def expected_initial_bin_sums(block, level):
    """Compute the expected ``bin_sums`` output when every predicted probability is 0.5."""
    weight = np.where(block["installs"], 2**30, 2**28)
    row_stats = np.array([np.ones(ROWS), weight * (block["installs"] - 0.5), weight])
    leaves = np.where(
        block["draws"] < 0.75 * 2**32, get_leaf_indices(block, level.splits), 0
    )
    return [
        row_stats[:, leaves == node]
        @ np.eye(BINS)[block["bins"][feature, leaves == node]]
        for node, features in level.inputs_by_node.items()
        for feature in features
    ]


@pytest.mark.parametrize("nodes", [[], [1, 3, 6], range(1, 64), range(1, 400)])
def test_margin_equals_leaf_value(block, nodes):
    tree = Tree(make_splits(nodes), np.arange(800.0).tolist())
    np.testing.assert_array_equal(
        blocks.compute_margin(block, [tree]), get_leaf_indices(block, tree.splits)
    )


def test_residuals_are_computed_once_per_level(block, monkeypatch):
    monkeypatch.setattr(blocks, "probability", Mock(wraps=blocks.probability))
    level = LevelRequest(
        [], make_splits(range(1, 32)), {n: [n % 4, 4] for n in range(32, 64)}
    )
    sums = blocks.bin_sums(block, [level], SAMPLED_ROUND, BINS)
    np.testing.assert_array_equal(sums, expected_initial_bin_sums(block, level))
    assert blocks.probability.call_count == 1


def test_large_node_aggregates_two_features_per_pass(block, monkeypatch):
    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    level = LevelRequest([], [], {1: range(INPUTS)})
    sums = blocks.bin_sums(block, [level], SAMPLED_ROUND, BINS)
    np.testing.assert_array_equal(sums, expected_initial_bin_sums(block, level))
    assert np.bincount.call_count == 3 * 3


def test_deep_level_nodes_share_aggregation_passes(block, monkeypatch):
    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    level = LevelRequest(
        [], make_splits(range(1, 32)), {n: [n % 3, 3 + n % 2] for n in range(35, 64)}
    )
    sums = blocks.bin_sums(block, [level], SAMPLED_ROUND, BINS)
    np.testing.assert_array_equal(sums, expected_initial_bin_sums(block, level))
    assert np.bincount.call_count == 2 * 3


def test_worker_calls_gc_freeze_only_once(monkeypatch):
    monkeypatch.setattr(blocks.gc, "freeze", Mock())
    assert blocks.add_up(
        blocks.add_up(0, np.array([1, 2])), np.array([3, 4])
    ).tolist() == [4, 6]
    assert blocks.gc.freeze.call_count == 1


def test_previous_trees_are_applied_only_to_rows_in_requested_nodes(block, monkeypatch):
    monkeypatch.setattr(blocks, "add_steps", Mock(wraps=blocks.add_steps))
    noop_tree = Tree(make_splits([1, 2, 3]), [0.0] * 8)
    level = LevelRequest(
        [noop_tree], make_splits([1, 2, 3]), {4: range(INPUTS), 7: range(INPUTS)}
    )
    sums = blocks.bin_sums(block, [level], SAMPLED_ROUND, BINS)
    np.testing.assert_array_equal(sums, expected_initial_bin_sums(block, level))
    assert len(blocks.add_steps.call_args.args[0]) == sums[::INPUTS, 0].sum() < ROWS / 2


@pytest.mark.parametrize("nodes", [1, 2, 32])
def test_gradient_steps_derive_weights_from_install_counts(block, nodes, monkeypatch):
    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    level = LevelRequest(
        [], make_splits(range(1, nodes)), {n: [4] for n in range(nodes, 2 * nodes)}
    )
    sums = blocks.bin_sums(block, [level], SAMPLED_ROUND, BINS)
    np.testing.assert_array_equal(sums, expected_initial_bin_sums(block, level))
    assert len(np.bincount.call_args.args[0]) <= block["installs"].sum()


@pytest.mark.parametrize("copies", [1, 64])
def test_newton_bin_sums_are_exact_without_bincount(block, copies, monkeypatch):
    block["margins"] = np.random.default_rng(1).normal(size=(1, ROWS))
    block["bins"][0] = 0
    level = LevelRequest([], [], {1: range(INPUTS)})
    newton_round = SAMPLED_ROUND._replace(newton=True)
    row_stats = [
        np.ones(ROWS),
        *blocks._compute_residuals(
            block["installs"], block["margins"][0], newton_round
        ),
    ]
    sampled = np.array(row_stats, np.int64) * (block["draws"] < 0.75 * 2**32)
    expected = [
        copies * sampled @ np.eye(BINS, dtype=np.int64)[feature_bins]
        for feature_bins in block["bins"]
    ]

    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    tiled_block = {name: np.tile(values, copies) for name, values in block.items()}
    np.testing.assert_array_equal(
        blocks.bin_sums(tiled_block, [level], newton_round, BINS), expected
    )
    np.bincount.assert_not_called()
