"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from clickloom.llm import line_sets
from clickloom.llm.line_dedup import deduplicate_lines
from tests.llm.corpus import (
    DOCS_SCHEMA,
    as_tuples,
    replace_random_words,
    create_df,
    in_order,
    generate_words,
    tokenize,
)
from tests.support import run_jobs_concurrently

THRESHOLDS = (Fraction(4, 5), Fraction(1, 2))
LONG_DOC_WORDS = generate_words(7, 30_000)

EDGE_CASE_ROWS = [
    (1, "Same line\n\n \nsame\tLINE\r\n\nÉ"),
    (2, "line same"),
    (2, "line same"),
    (3, "é\nÉ\nnew"),
    (None, "same line"),
    (4, None),
    (5, ""),
    (6, " ".join(LONG_DOC_WORDS)),
    (7, " ".join(LONG_DOC_WORDS[1000:])),
    (8, " ".join([*LONG_DOC_WORDS[:1000], *generate_words(8, 9000)])),
]


def corpus():
    """Generate documents mixing small-vocabulary, near-duplicate and unrelated lines."""
    rng = random.Random(0)
    lines = [rng.sample("abcdefghijklmn", rng.randint(1, 12)) for _ in range(300)]
    lines += [
        replace_random_words(generate_words(1, 30), seed, 1 + seed % 4)
        for seed in range(100, 400)
    ]
    lines += [generate_words(seed // 2, 20 + seed % 7 * 2) for seed in range(10, 310)]
    rng.shuffle(lines)
    return [(n, "\n".join(map(" ".join, lines[n::150]))) for n in range(150)]


def similarity(left, right):
    left = set(tokenize(left))
    right = set(tokenize(right))
    return Fraction(len(left & right), len(left | right))


@pytest.fixture(scope="module")
def result(spark):
    edge_case_df = create_df(
        spark,
        [(*row, "x", "y") for row in EDGE_CASE_ROWS],
        f"{DOCS_SCHEMA}, _key string, n_lines string",
    )
    jobs = {
        threshold: lambda threshold=threshold: deduplicate_lines(
            create_df(spark, corpus()), threshold
        ).collect()
        for threshold in THRESHOLDS
    }
    jobs["odd"] = lambda: as_tuples(deduplicate_lines(edge_case_df).drop("removed"))
    jobs["empty"] = lambda: deduplicate_lines(create_df(spark, [])).collect()
    jobs["blank"] = lambda: deduplicate_lines(create_df(spark, [(1, " \n")])).collect()
    return run_jobs_concurrently(spark, jobs)


@pytest.mark.parametrize("threshold", THRESHOLDS)
def test_removes_exactly_the_lines_matching_an_earlier_line(result, threshold):
    lines = {
        (doc_id, n): line
        for doc_id, text in corpus()
        for n, line in enumerate(text.split("\n"))
    }
    word_sets = [set(line.split()) for line in lines.values()]
    duplicate_keys = {
        key
        for index, (key, words) in enumerate(zip(lines, word_sets))
        if any(
            len(words & other) >= threshold * len(words | other)
            for other in word_sets[:index]
        )
    }
    assert 200 < len(duplicate_keys) < 800
    rows = result(threshold)
    assert {
        (row.doc_id, removed.line_no) for row in rows for removed in row.removed
    } == duplicate_keys

    for row in rows:
        expected_lines = [
            line
            for key, line in lines.items()
            if key[0] == row.doc_id and key not in duplicate_keys
        ]
        assert (row.text, row.n_lines) == ("\n".join(expected_lines), 6)
        for removed in row.removed:
            key, match_key = (row.doc_id, removed.line_no), (
                removed.match_id,
                removed.match_line_no,
            )
            assert match_key < key
            jaccard = similarity(lines[key], lines[match_key])
            assert jaccard >= threshold and removed.similarity == float(jaccard)


@pytest.mark.parametrize("crowding, partners", [(99, 256), (99, 3), (8, 256)])
def test_similar_pairs_share_a_token_after_candidate_filtering(
    spark, monkeypatch, crowding, partners
):
    monkeypatch.setattr(line_sets, "MAX_SCREENED_PARTNERS", partners)
    lines = list(enumerate(line for _, text in corpus() for line in text.split("\n")))
    lines_df = create_df(spark, lines, "set_id bigint, text string")
    threshold = THRESHOLDS[0]
    word_frequencies = line_sets.count_words(lines_df)._replace(crowding=crowding)
    signatures_df = line_sets.build_set_signatures(
        lines_df, word_frequencies, threshold
    )
    candidate_tokens = {set_id: set() for set_id, _ in lines}
    for entry in line_sets.find_candidate_entries(
        signatures_df, 0, threshold
    ).collect():
        candidate_tokens[entry.set_id].add(entry.token)

    word_sets = [set(line.split()) for _, line in lines]
    for a, b in combinations(candidate_tokens, 2):
        assert candidate_tokens[a] & candidate_tokens[b] or 5 * len(
            word_sets[a] & word_sets[b]
        ) < 4 * len(word_sets[a] | word_sets[b])
    assert not all(candidate_tokens.values())


def test_word_set_overlap_counts_distinct_words(spark):
    lines = [
        "a b  A\tb",
        "B c",
        "É é",
        "é",
        "",
        " \r",
        " ".join(LONG_DOC_WORDS),
        " ".join(LONG_DOC_WORDS[1000:]),
    ]
    pairs = [(left, right) for left in lines for right in lines]
    pairs_df = create_df(spark, pairs, "one string, other string")
    set_pairs = [(set(tokenize(left)), set(tokenize(right))) for left, right in pairs]
    actual = [
        tuple(row[0])
        for row in pairs_df.select(line_sets.word_set_overlap("one", "other")).collect()
    ]
    assert actual == [
        (len(left & right), len(left | right)) for left, right in set_pairs
    ]


def test_handles_edge_case_rows(result):
    deduplicated_texts = {1: "Same line\n\n \n\nÉ", 2: "", 3: "é\nnew", 7: ""}
    expected = [
        (
            doc_id,
            deduplicated_texts.get(doc_id, text),
            "x",
            0 if text is None else text.count("\n") + 1,
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert result("odd") == in_order(expected)
    assert result("empty") == []
    assert result("blank") == [(1, " \n", 2, [])]
