"""Tests for exact deduplication against hand-computed results."""

import pytest

from clickloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import DOCS_SCHEMA, as_tuples, create_df, in_order
from tests.support import physical_plan, run_jobs_concurrently

LONG_TEXT = "é" * 500_000
SCHEMA = f"{DOCS_SCHEMA}, group_size string, _digest string"

# Input doc_id and text, followed by the expected keep_id, group_size and kept flag.
CASES = [
    (1, "a b", 2, 3, False),
    (2, "a \n b", 2, 3, True),
    (3, "\tab\r\x0b", 2, 3, False),
    (4, "A b", 4, 1, True),
    (5, None, 7, 3, False),
    (6, "", 7, 3, False),
    (7, " ", 7, 3, True),
    (8, LONG_TEXT + "x", 8, 2, True),
    (9, LONG_TEXT + "x", 8, 2, False),
    (10, LONG_TEXT + "y", 10, 1, True),
    (11, "twice", 11, 3, True),
    (11, "twice", 11, 3, False),
    (None, "twice", 11, 3, False),
    (11, "another text", 11, 1, True),
    (None, "no id at all", None, 1, True),
]


@pytest.fixture(scope="module")
def result(spark):
    docs_df = create_df(
        spark, [(doc_id, text, "x", "y") for doc_id, text, *_ in CASES], SCHEMA
    )
    return run_jobs_concurrently(
        spark,
        {
            "marked": lambda: mark_exact_duplicates(docs_df),
            "short prefix": lambda: mark_exact_duplicates(docs_df, prefix_chars=1),
            "dropped": lambda: drop_exact_duplicates(docs_df),
            "empty": lambda: drop_exact_duplicates(docs_df.limit(0)),
        },
    )


@pytest.mark.parametrize("run", ["marked", "short prefix"])
def test_keeps_longest_text_then_lowest_id_per_group(result, run):
    assert result(run).columns == ["doc_id", "_digest", "keep_id", "group_size", "kept"]
    assert as_tuples(result(run)) == in_order(
        (doc_id, "y", *expected) for doc_id, _, *expected in CASES
    )


def test_drop_exact_duplicates_returns_kept_rows_with_all_columns(result):
    expected = [
        (doc_id, text, "x", "y") for doc_id, text, *_, is_kept in CASES if is_kept
    ]
    assert as_tuples(result("dropped")) == in_order(expected)
    assert result("empty").isEmpty()


def test_applies_partial_window_group_limit_before_shuffle(result):
    assert "row_number(), 1, Partial" in physical_plan(result("dropped"))
