"""Pin every model's tuned hyperparameters to catch accidental changes."""

from dataclasses import astuple

import pytest

from clickloom.cli import discover_jobs
from clickloom.models.neural import NetworkSettings
from clickloom.plans import training

BASE_FEATURES = "app device os channel hour"

# Rounds, patience, depth, learning rate, positive class weight, rows per leaf, bins,
# row and column subsampling rates, seed.
GAP_TREE_PARAMS = (1000, 30, 3, 0.1, 200, 100, 100, 0.7, 0.9, 0)
DEEP_TREE_PARAMS = (100, None, 6, 0.1406, 500, 100, 256, 1, 0.1, 0)

# Job name -> (hyperparameters, predictor count, categorical features).
EXPECTED_TREE_PRESETS = {
    "main": ((3000, 60, 3, 0.2, 200, 100, 100, 0.7, 0.9, 0), 34, BASE_FEATURES),
    "group_stats": ((2000, 50, 3, 0.2, 200, 100, 100, 0.7, 0.9, 0), 22, BASE_FEATURES),
    "gaps": (GAP_TREE_PARAMS, 24, BASE_FEATURES),
    "wide_gaps": (
        GAP_TREE_PARAMS,
        35,
        f"{BASE_FEATURES} uniq_hour_by_os_device_app_channel",
    ),
    "hourly_counts": (
        (1000, 50, 4, 0.1, 99.7, 100, 100, 0.7, 0.7, 0),
        20,
        f"{BASE_FEATURES} wday",
    ),
    "simple_counts": (
        (1500, 60, 3, 0.15, 99, 100, 100, 0.7, 0.9, 0),
        18,
        "ip app device os channel",
    ),
    "group_stats_deep": (DEEP_TREE_PARAMS, 22, ""),
    "gaps_deep": (DEEP_TREE_PARAMS, 24, ""),
    "hourly_counts_deep": (DEEP_TREE_PARAMS, 20, ""),
    "simple_counts_deep": (DEEP_TREE_PARAMS, 18, ""),
}


@pytest.fixture
def recipe_of(monkeypatch):
    monkeypatch.setattr(training, "train_and_score", lambda *args, **kwargs: args[3])
    return lambda name: discover_jobs()[f"train_score_{name}"](None, "")


@pytest.mark.parametrize("name", EXPECTED_TREE_PRESETS)
def test_tree_jobs_use_expected_presets(recipe_of, name):
    settings, predictors, categories = EXPECTED_TREE_PRESETS[name]
    model_spec = recipe_of(name)
    assert astuple(model_spec.settings) == settings
    assert len(model_spec.features.predictors) == predictors
    assert set(model_spec.features.categories) == set(categories.split())


@pytest.mark.parametrize(
    "name, predictors, categories", [("embedding", 11, 10), ("dense", 14, 7)]
)
def test_neural_jobs_use_expected_presets(recipe_of, name, predictors, categories):
    model_spec = recipe_of(f"neural_{name}")
    assert model_spec.settings == NetworkSettings((16, 8), 15, 32_000, 0.99, 0.01, 0)
    assert len(model_spec.features.predictors) == predictors
    assert len(model_spec.features.categories) == categories
