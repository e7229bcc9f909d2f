"""Test that backtesting a large click log keeps only one date's features on disk at a time."""

from pathlib import Path
from urllib.parse import urlparse

import pandas as pd

from clickloom.models.recipes import Recipe
from clickloom.models.trees import TreeSettings
from clickloom.operators.feature_set import FeatureSet
from clickloom.plans import training
from tests import made_up


def test_feature_files_are_deleted_before_fitting_next_date(
    spark, learnable_tables, tmp_path, monkeypatch
):
    train = learnable_tables["train_clicks"]
    valid = learnable_tables["valid_clicks"]
    day_offsets = pd.to_timedelta(valid.click_id % 2, "D")
    valid = valid.assign(click_time=valid.click_time + day_offsets)
    tables = {"train_clicks": train, "valid_clicks": valid}
    feature_files = []
    on_disk_counts = []
    original_fit = Recipe.fit

    def spy_fit(model_spec, df):
        feature_files.append(Path(urlparse(df.inputFiles()[0]).path))
        on_disk_counts.append(sum(path.exists() for path in feature_files))
        return original_fit(model_spec, df)

    monkeypatch.setattr(Recipe, "fit", spy_fit)
    monkeypatch.setattr(training, "BACKTEST_ROWS_AT_ONCE", len(train), raising=False)
    model_spec = Recipe(FeatureSet(("app",), (), ()), TreeSettings(rounds=1))
    result = training.backtest_by_day(
        spark, made_up.write_tables(tables, tmp_path), recipe=model_spec
    )
    assert (on_disk_counts, result.count()) == ([1, 1], len(valid))
