"""Test report jobs on eight synthetic clicks against hand-computed values."""

from functools import partial

import pandas as pd
import pytest

from clickloom.cli import discover_jobs
from clickloom.sources.tables import SCHEMAS
from tests import made_up
from tests.support import run_jobs_concurrently

THURSDAY = pd.Timestamp("2024-02-29")
FRIDAY = pd.Timestamp("2024-03-01")
HOUR = pd.Timedelta("1h")

INPUT_ROWS = {
    "train_clicks": [
        (0, 1, 10, 1, 5, 7, THURSDAY + 23 * HOUR, 1),
        (1, 1, 9, 1, None, 7, THURSDAY + 23 * HOUR, 0),
    ],
    "valid_clicks": [
        (0, 1, 100, 1, 5, 7, FRIDAY + 4 * HOUR, 0),
        (1, 2, 9, 1, 5, 7, FRIDAY + 4 * HOUR, 1),
        (2, 3, 9, 1, 5, 7, FRIDAY + 4 * HOUR, 0),
        (3, None, None, 1, 5, 7, FRIDAY + 9 * HOUR, 0),
    ],
    "test_clicks": [
        (0, 2, 10, 0, 5, 7, FRIDAY + 9 * HOUR),
        (1, 2, 10, 3, 5, 7, FRIDAY + 9 * HOUR),
    ],
    "valid_scores": [(0, "a", 0.1), (1, "a", 0.5), (2, "a", 0.5), (3, "a", 0.9)],
    "test_scores": [(0, "a", 0.5), (1, "a", 0.95), (1, "b", None), (8, "b", 0.3)],
    "base_models": [("a", "", None, None, 0.5, True)],
    "feature_specs": [
        ("load", "count", ["ip"], "channel"),
        ("pause", "prev", ["ip"], None),
    ],
}

EXPECTED = {
    # Sorted categories: apps 9, 10, 100; devices 0, 1, 3; hours 4, 9, 23; days 1, 29; weekdays 3, 4.
    "label_encode": [
        ("test", 0, 1, 0, 0, 0, 1, 0, 1),
        ("test", 1, 1, 2, 0, 0, 1, 0, 1),
        ("train", 0, 1, 1, 0, 0, 2, 1, 0),
        ("train", 1, 0, 1, None, 0, 2, 1, 0),
        ("valid", 0, 2, 1, 0, 0, 0, 0, 1),
        ("valid", 1, 0, 1, 0, 0, 0, 0, 1),
        ("valid", 2, 0, 1, 0, 0, 0, 0, 1),
        ("valid", 3, None, 1, 0, 0, 1, 0, 1),
    ],
    "split_profile": [
        ("all", 8, 2, 1 / 3, 101, 4, 6, 8, 24, 30, 5),
        ("test", 2, None, None, 11, 4, 6, 8, 10, 2, 5),
        ("train", 2, 1, 1 / 2, 11, 2, 6, 8, 24, 30, 4),
        ("valid", 4, 1, 1 / 4, 101, 2, 6, 8, 10, 2, 5),
    ],
    "check_score_coverage": [
        ("test", "a", 2, 0, 0, 0, True),
        ("test", "b", 2, 1, 1, 1, False),
        ("valid", "a", 4, 0, 0, 0, True),
        ("valid", "b", 0, 0, 0, 4, False),
    ],
    # Positive vs. negatives: "load" is 1 vs. (3, 1, null); "pause" is null vs. (18000, null, null).
    "feature_auc": [("load", 1.5 / 3), ("pause", 1 / 3)],
    # At 0.9, model a's empirical CDF is 1 for validation scores and 0.5 for test scores.
    "score_shift": [("a", 4, 2, 0.5), ("b", 0, 1, None)],
    # In hour 4, the positive outranks one negative and ties with the other.
    "model_auc_by_hour": [("a", 4, 1, 2, 0.75), ("a", 9, 0, 1, None)],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    tables = {
        name: pd.DataFrame(rows, columns=SCHEMAS[name].split()[::2])
        for name, rows in INPUT_ROWS.items()
    }
    input_dir = made_up.write_tables(tables, tmp_path_factory.mktemp("by_hand"))

    def run_job(job):
        return sorted(map(tuple, discover_jobs()[job](spark, input_dir).collect()))

    return run_jobs_concurrently(
        spark, {job: partial(run_job, job) for job in EXPECTED}
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(result, job):
    assert result(job) == EXPECTED[job]
