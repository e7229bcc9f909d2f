"""Tests that each pipeline stage removes exactly the data injected for that stage."""

import pytest

import corpus_pipeline
from clickloom import storage
from clickloom.llm.tables import SCHEMAS
from tests.llm.corpus import (
    replace_random_words,
    create_df,
    generate_noisy_text,
    generate_words,
    tokenize,
    write_tables,
)
from tests.support import run_jobs_concurrently

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
CONFLICTING_COLUMNS = ["score", "kept", "group_size", "n_hit", "size", "row", "_score"]

ITEM = " ".join(generate_words(999, 20))
FILLER = " ".join(generate_words(998, 2_000))
CLEAN_TEXTS = {n: " ".join(generate_words(n, 120)) for n in range(150)}
INJECTED_TEXTS = [
    {n: generate_noisy_text(n, 120) for n in range(200, 260)},
    {300: CLEAN_TEXTS[1], 301: CLEAN_TEXTS[2].replace(" ", "\n")},
    {
        400 + n: " ".join(replace_random_words(CLEAN_TEXTS[3].split(), 400 + n, 1))
        for n in range(5)
    },
    {500: f"{ITEM} {' '.join(generate_words(500, 100))}"},
]
TEXTS = (
    CLEAN_TEXTS
    | {600: f"{FILLER} {ITEM}"}
    | {n: text for stage_texts in INJECTED_TEXTS for n, text in stage_texts.items()}
)
DOCUMENTS = [(n, text, "en", "abc"[n % 3], len(text)) for n, text in TEXTS.items()]
EDGE_CASE_ROWS = [
    (None, CLEAN_TEXTS[0], None, None, None),
    *[DOCUMENTS[1]] * 2,
    (7, None, None, "a", None),
    (8, "", "en", "a", 0),
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    labels = [(n, int(n in CLEAN_TEXTS), 0) for n in TEXTS if 10 < n < 300]
    input_dir = tmp_path_factory.mktemp("in")
    return write_tables(
        input_dir, documents=DOCUMENTS, labels=labels, benchmark=[(1, ITEM)]
    )


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("out")


@pytest.fixture(scope="module")
def result(spark, inputs, output):
    def run_stages(rows):
        schema = ", ".join(
            [SCHEMAS["documents"], *[f"{name} string" for name in CONFLICTING_COLUMNS]]
        )
        stage_dfs = [
            create_df(spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema)
        ]
        for _, stage in corpus_pipeline.STAGES:
            stage_dfs.append(storage.stage(stage(spark, stage_dfs[-1], inputs)))
        return stage_dfs[1:]

    return run_jobs_concurrently(
        spark,
        {
            "whole": lambda: corpus_pipeline.run(spark, inputs, str(output)).collect(),
            "odd": lambda: run_stages(EDGE_CASE_ROWS),
            "empty": lambda: run_stages([]),
        },
    )


def test_each_filter_removes_its_injected_documents(spark, result, output):
    result("whole")
    remaining_ids = set(TEXTS)
    for name, injected_texts in zip(STAGE_NAMES, INJECTED_TEXTS):
        stage_df = spark.read.parquet(str(output / name))
        remaining_ids -= set(injected_texts)
        assert stage_df.columns == COLUMNS
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(remaining_ids)
    expected_texts = CLEAN_TEXTS | {600: f"{FILLER} "}
    assert {row.doc_id: (row.text, row.n_chars) for row in stage_df.collect()} == {
        n: (text, len(text)) for n, text in expected_texts.items()
    }


def test_mix_upsamples_filtered_corpus_to_word_budget(result):
    segments = result("whole")
    assert {segment.doc_id for segment in segments} <= {*CLEAN_TEXTS, 600}
    assert sum(len(tokenize(segment.text)) for segment in segments) == pytest.approx(
        1.5 * 20_000, abs=2
    )


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(result):
    *filtered_dfs, mixed_df = result("odd")
    assert [df.count() for df in filtered_dfs] == [5, 3, 3, 3]
    assert all(df.columns == COLUMNS + CONFLICTING_COLUMNS for df in filtered_dfs)
    assert {row.doc_id for row in mixed_df.collect()} == {None, 1}
    assert set(mixed_df.select(*CONFLICTING_COLUMNS).collect()) == {
        tuple(CONFLICTING_COLUMNS)
    }
    assert all(df.isEmpty() for df in result("empty"))


def test_restart_reruns_only_the_incomplete_stage(spark, result, inputs, output):
    first_run_rows = result("whole")
    completed_stage_files = {
        path for name in STAGE_NAMES[:-1] for path in (output / name).iterdir()
    }
    (output / STAGE_NAMES[-1] / "_SUCCESS").unlink()
    assert sorted(corpus_pipeline.run(spark, inputs, str(output)).collect()) == sorted(
        first_run_rows
    )
    assert all(path.exists() for path in completed_stage_files)
