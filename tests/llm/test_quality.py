"""Tests for the quality classifier: held-out accuracy and the published FTRL update formulas."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm import queries
from clickloom.llm.quality import FtrlSettings, HashedNgrams, QualityModel
from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_df,
    generate_noisy_text,
    generate_words,
    write_tables,
)
from tests.support import to_indexed_pandas, run_jobs_concurrently

LABELS_SCHEMA = "doc_id bigint, label int"
QUALITY_LABELS = {n: int(n % 4 > 0) for n in range(600)}
ROWS = [
    (n, " ".join(generate_words(n, 60)) if label else generate_noisy_text(n, 60))
    for n, label in QUALITY_LABELS.items()
]
SHARDED_FTRL = FtrlSettings(max_examples=300, shard_examples=100)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    def run_quality_job(input_dir, flip_held_out):
        labels = [
            (n, label ^ (flip_held_out and is_held_out(n)), 0)
            for n, label in QUALITY_LABELS.items()
        ]
        documents = [(*row, "en", "web", 0) for row in ROWS]
        inputs = write_tables(input_dir, documents=documents, labels=labels)
        return to_indexed_pandas(queries.quality_scores(spark, inputs), "doc_id")

    train_labels = list(QUALITY_LABELS.items())[:400]
    edge_case_docs = [*reversed(ROWS), *ROWS[:50], (None, "x")]
    edge_case_labels = [
        *train_labels,
        *train_labels[:9],
        (None, 1),
        (500, None),
        (9999, 0),
    ]
    input_dirs = [tmp_path_factory.mktemp("in") for _ in range(2)]
    return run_jobs_concurrently(
        spark,
        {
            "job": lambda: run_quality_job(input_dirs[0], False),
            "flipped": lambda: run_quality_job(input_dirs[1], True),
            "sharded": lambda: QualityModel.fit(
                create_df(spark, ROWS),
                create_df(spark, train_labels, LABELS_SCHEMA),
                ftrl=SHARDED_FTRL,
            ),
            "odd": lambda: QualityModel.fit(
                create_df(spark, edge_case_docs),
                create_df(spark, edge_case_labels, LABELS_SCHEMA),
                ftrl=SHARDED_FTRL,
            ),
            "untaught": lambda: QualityModel.fit(
                create_df(spark, ROWS), create_df(spark, [], LABELS_SCHEMA)
            ),
        },
    )


def test_classifies_held_out_documents_without_label_leakage(result):
    scored = result("job")
    assert list(scored.held_out) == list(map(is_held_out, QUALITY_LABELS))
    assert (scored.predicted == list(QUALITY_LABELS.values()))[
        scored.held_out
    ].mean() > 0.98
    assert list(scored.predicted) == list(scored.score >= 0.3)
    assert list(result("flipped").score) == list(scored.score)


def test_sharded_training_is_robust_to_reordered_and_edge_case_rows(spark, result):
    scored = to_indexed_pandas(
        result("sharded").score(create_df(spark, ROWS[400:])), "doc_id"
    )
    assert ((scored.score > 0.5) == list(QUALITY_LABELS.values())[400:]).mean() > 0.98
    np.testing.assert_allclose(
        result("odd").weights, result("sharded").weights, atol=1e-6
    )


def test_reloaded_model_scores_edge_case_rows_without_truncation(
    spark, result, tmp_path
):
    result("sharded").save(spark, str(tmp_path / "model"))
    model = QualityModel.load(spark, str(tmp_path / "model"))
    noisy_suffix_text = (
        " ".join(generate_words(1, 2_000)) + " " + generate_noisy_text(3, 200_000)
    )
    texts = [None, "", " ", ROWS[1][1], ROWS[1][1], noisy_suffix_text]
    docs_df = create_df(
        spark,
        [(None, text, "x", "y") for text in texts],
        f"{DOCS_SCHEMA}, score string, _fields string",
    )
    scored = model.score(docs_df).collect()
    scores = [row.score for row in scored]
    assert scores[:3] == [pytest.approx(1 / (1 + math.exp(-model.weights[-1])))] * 3
    assert scores[3] == scores[4] > 0.7 > 0.3 > scores[5]
    assert {row["_fields"] for row in scored} == {"y"}
    assert model.score(docs_df.limit(0)).isEmpty()
    assert {row.score for row in result("untaught").score(docs_df).collect()} == {0.5}


def test_ngram_features_do_not_cross_document_boundaries():
    texts = ["one two two", "", "two", "Two three"]
    features, values, offsets = HashedNgrams().of(pa.array(texts))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        expected = HashedNgrams().of(pa.array([text]))
        assert (list(features[start:stop]), list(values[start:stop])) == tuple(
            map(list, expected[:2])
        )


def test_update_matches_ftrl_proximal_formulas():
    ftrl = FtrlSettings(alpha=0.5, beta=1, l1=0.2, l2=0.3)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6
    for label in rng.integers(0, 2, 50):
        example = dict(zip(rng.permutation(6)[:3], rng.random(3)))
        ftrl.learn(
            state, np.array(list(example)), np.array(list(example.values())), label
        )
        numerators = {
            i: 0 if abs(z[i]) <= 0.2 else math.copysign(0.2, z[i]) - z[i]
            for i in example
        }
        weights = {i: numerators[i] / ((1 + n[i] ** 0.5) / 0.5 + 0.3) for i in example}
        probability = 1 / (
            1 + math.exp(-sum(weights[i] * x for i, x in example.items()))
        )
        for i, x in example.items():
            gradient = (probability - label) * x
            z[i] += (
                gradient
                - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.5 * weights[i]
            )
            n[i] += gradient**2
    np.testing.assert_allclose(state, [z, n])
