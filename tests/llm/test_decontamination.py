"""Tests for the suffix automaton (against a brute-force window search) and the overlap report."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.decontamination import decontaminate, find_overlaps
from clickloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import DOCS_SCHEMA, as_tuples, create_df, in_order, generate_words

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION, ANSWER, FILLER = (
    " ".join(generate_words(seed, size)) for seed, size in enumerate((20, 15, 100_000))
)
BENCHMARK = [
    (10, QUESTION),
    (10, QUESTION),
    (9, ANSWER),
    (None, "Tiny item"),
    (5, None),
    (6, "?!"),
]
ROWS = [
    (1, f"{QUESTION.replace(' ', ', ').replace('a', 'A')} - {ANSWER}"),
    (2, f"{FILLER} ({ANSWER}) end"),
    (3, " ".join(QUESTION.split()[:12])),
    *[(None, "a tiny, ITEM!")] * 2,
    (5, None),
    (6, ""),
]


@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.text("abcd", max_size=25),
    st.integers(1, 5),
)
@settings(max_examples=500, deadline=None)
def test_automaton_finds_all_matching_windows_and_longest_match(items, text, window):
    automaton = SuffixAutomaton.of(list(enumerate(items)), window)
    matches = list(automaton.windows_in(text))
    expected = {
        (start, start + width, item_id)
        for item_id, item in enumerate(items)
        if (width := min(window, len(item)))
        for start in range(len(text) - width + 1)
        if text[start : start + width] in item
    }
    assert {
        (start, stop, item_id)
        for start, stop, state, _ in matches
        for item_id in automaton.items[state]
    } == expected
    for _, stop, _, longest_match in matches:
        starts = [
            start
            for start in range(stop)
            if any(text[start:stop] in item for item in items)
        ]
        assert longest_match == stop - starts[0]
    assert len(automaton.moves) <= 2 * sum(map(len, items)) + 1


@pytest.mark.parametrize("shard_bytes", [10**6, 8])
def test_overlap_report_is_independent_of_shard_count(spark, shard_bytes):
    overlaps_df = find_overlaps(
        create_df(spark, ROWS),
        create_df(spark, BENCHMARK, ITEMS_SCHEMA),
        shard_bytes=shard_bytes,
    )
    columns = "doc_id n_words n_hit longest_match items spans.start clean_text contaminated".split()
    assert as_tuples(overlaps_df.select(*columns)) == in_order(
        [
            (1, 35, 35, 20, ["10", "9"], [0], "", True),
            (2, 100_016, 15, 15, ["9"], [100_000], f"{FILLER} () end", False),
            (3, 12, 0, 0, [], [], ROWS[2][1], False),
            *[(None, 3, 2, 2, [], [1], "a !", True)] * 2,
            (5, 0, 0, 0, [], [], None, False),
            (6, 0, 0, 0, [], [], "", False),
        ]
    )


def test_decontaminate_removes_documents_or_spans_and_preserves_other_columns(spark):
    docs_df = create_df(
        spark,
        [(*row, "x", "y") for row in ROWS],
        f"{DOCS_SCHEMA}, contaminated string, row string",
    )
    benchmark_df = create_df(spark, BENCHMARK, ITEMS_SCHEMA)
    expected = [(2, f"{FILLER} () end"), ROWS[2], (5, None), (6, "")]
    assert as_tuples(decontaminate(docs_df, benchmark_df)) == in_order(
        (*row, "x", "y") for row in expected
    )
    assert as_tuples(decontaminate(docs_df, benchmark_df.limit(0))) == as_tuples(
        docs_df
    )
    assert decontaminate(docs_df.limit(0), benchmark_df).isEmpty()
