"""Test the row position, rank and lag operators against pandas."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_array_equal
from clickloom.operators.ranking import (
    with_dense_rank,
    with_position,
    with_lag,
    with_rank,
)
from tests.support import to_indexed_pandas


@pytest.fixture(scope="module")
def scores():
    rng = np.random.default_rng(0)
    values = [
        *[0.5] * 40,
        *[np.nan] * 20,
        0.0,
        -0.0,
        -np.inf,
        np.inf,
        5e-324,
        *rng.random(60),
    ]
    return pd.DataFrame(
        {
            "click_id": np.arange(400) * 3,
            "model": rng.choice(["big", "big", "big", "other", None], 400),
            "score": rng.choice(values, 400),
        }
    ).assign(model=lambda pdf: pdf.model.mask(pdf.index < 3, "tiny"))


@pytest.fixture
def rows(any_session, scores):
    return any_session.createDataFrame(
        pa.Table.from_pandas(scores[::-1], preserve_index=False)
    )


def test_average_and_percentile_ranks(rows, scores):
    ranked = to_indexed_pandas(with_rank(rows, ["model"]))
    groups = scores.groupby("model", dropna=False).score
    assert_array_equal(ranked["rank"], groups.rank())
    assert_array_equal(ranked.rank_share, groups.rank() / groups.transform("size"))


def test_dense_ranks(rows, scores):
    ranked = to_indexed_pandas(with_dense_rank(rows, "score"))
    assert_array_equal(ranked.dense_rank, scores.score.rank(method="dense"))


def test_row_positions(rows, scores):
    numbered = to_indexed_pandas(with_position(rows, ["click_id"], ["model"]))
    assert_array_equal(
        numbered.row_pos, scores.groupby("model", dropna=False).cumcount()
    )


def test_lag_does_not_skip_nulls(rows, scores):
    lagged = to_indexed_pandas(with_lag(rows, "score", ["click_id"], "previous"))
    assert_array_equal(lagged.previous, scores.score.shift())
