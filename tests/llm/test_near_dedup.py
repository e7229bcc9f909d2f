"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from clickloom.llm.minhash import MinHash
from clickloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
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

LONG_DOC_WORDS = generate_words(9, 150_000)
TEXTS = [
    *[
        " ".join(replace_random_words(generate_words(1, 150), seed, seed % 6))
        for seed in range(100, 220)
    ],
    *[
        " ".join(generate_words(2, 400)[start : start + 100])
        for start in range(0, 160, 8)
    ],
    *[" ".join(generate_words(3, size)) for size in (104, 84, 67)],
    *[" ".join(generate_words(seed, 30)) for seed in range(10, 30)],
    *["Two words", "two\nWORDS", "two words more", None, "", " \n", None],
    *[
        " ".join(LONG_DOC_WORDS),
        " ".join([*LONG_DOC_WORDS[:-50], "end"]),
        " ".join([*LONG_DOC_WORDS[:99], *generate_words(8, 900)]),
    ],
]
ROWS = [((37 * index) % 211, text) for index, text in enumerate(TEXTS)]

A = " ".join(generate_words(4, 40))
B = " ".join(generate_words(5, 40))
EDGE_CASE_ROWS = [(None, A), (1, A), (1, A), (5, A), (5, B), (7, B), (8, None)]


def shingles(text, width=5):
    words = tokenize(text)
    return {
        tuple(words[i : i + width])
        for i in range(min(len(words), max(len(words) - width + 1, 1)))
    }


def brute_force_dedup(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and Fraction(
            overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ) >= Fraction(4, 5):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return in_order(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], doc_id == labels[doc_id])
        for doc_id in shingle_sets
    )


@pytest.fixture(scope="module")
def result(spark):
    edge_case_df = create_df(
        spark,
        [(*row, "x", "y") for row in EDGE_CASE_ROWS],
        f"{DOCS_SCHEMA}, kept string, _word string",
    )
    return run_jobs_concurrently(
        spark,
        {
            "whole": lambda: as_tuples(find_near_duplicates(create_df(spark, ROWS))),
            "tiny blocks": lambda: as_tuples(
                find_near_duplicates(create_df(spark, ROWS), block_bytes=20_000)
            ),
            "odd": lambda: as_tuples(find_near_duplicates(edge_case_df)),
            "dropped": lambda: as_tuples(drop_near_duplicates(edge_case_df)),
        },
    )


@pytest.mark.parametrize("run", ["whole", "tiny blocks"])
def test_clusters_match_brute_force(result, run):
    assert result(run) == brute_force_dedup(ROWS)


def test_handles_null_and_duplicate_ids(result):
    cluster_rows = [(doc_id, 36, 1, doc_id == 1) for doc_id in (1, 1, 5, 5, 7)]
    assert result("odd") == in_order(
        [(None, 36, None, True), *cluster_rows, (8, 0, 8, True)]
    )


def test_drop_near_duplicates_preserves_other_columns(result):
    assert result("dropped") == in_order(
        (*row, "x", "y") for row in EDGE_CASE_ROWS if row[0] not in (5, 7)
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased_with_expected_standard_error(
    spark, bits
):
    minhash = MinHash(shingle_words=1, bits=bits)
    vocabularies = [[f"{pair}-{word}" for word in range(100)] for pair in range(300)]
    rows = [
        (0, " ".join(words))
        for vocabulary in vocabularies
        for words in (vocabulary[:80], vocabulary[20:])
    ]
    signature_rows = (
        create_df(spark, rows).select(minhash.sketch(col("text")).signature).collect()
    )
    signatures = np.array([row[0] for row in signature_rows])
    assert signatures.shape[1] == 6 * bits

    estimates = [
        minhash.estimate(a[None], b)[0]
        for a, b in zip(signatures[::2], signatures[1::2])
    ]
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.01)
    assert np.std(estimates) == pytest.approx(minhash.standard_error(0.6), rel=0.2)
    assert minhash.estimate(signatures[2:], signatures[0]).mean() == pytest.approx(
        0, abs=0.01
    )


def test_exact_set_overlaps_match_reference_shingles():
    texts = ["a b c a b c a", "A b", "a b", "c a b x", ""]
    actual = [
        set(doc_shingles)
        for doc_shingles in MinHash(shingle_words=3).exact_sets(pa.array(texts))
    ]
    expected = [shingles(text, 3) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]
