"""Tests that corpus jobs with an equivalent SQL query return the same rows as DuckDB."""

from functools import partial
from pathlib import Path

import pytest

from clickloom.llm import queries
from tests.llm.corpus import replace_random_words, generate_words, write_tables
from tests.support import assert_same_rows, run_sql, run_jobs_concurrently

SQL_FILES = {
    path.stem: path for path in Path(queries.__file__).parent.glob("sql/*.sql")
}
INPUTS = ("sample", "odd", "empty")


def write_edge_case_corpus(directory):
    base_words = generate_words(0, 120)
    item_words = generate_words(1, 30)
    texts = [None, "", " \t\x0b", "One", "o n e", "ONE", "É b", "é b", "a\u00a0b", "ab"]
    texts += [
        " ".join(replace_random_words(base_words, seed, seed % 5)) for seed in range(30)
    ]
    texts += [
        " ".join([*generate_words(2, size), *item_words[:13]]) for size in (247, 248)
    ]
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 50
    htmls = [None, "", "x" * 999, "x" * 999, "é" * 500, "é" * 500, page, page, page]
    return write_tables(
        directory,
        documents=[(9 - n, text, "en", "web", 0) for n, text in enumerate(texts)],
        benchmark=[
            (10, ", ".join(item_words)),
            (9, " ".join(item_words[:4])),
            (2, "one"),
            (3, None),
            (4, "?"),
        ],
        pages=[
            (n, None if n % 2 else "http://a.example/ x", html)
            for n, html in enumerate(htmls)
        ],
    )


@pytest.fixture(scope="module")
def finished(spark, sample_dir, tmp_path_factory):
    edge_case_dir = write_edge_case_corpus(tmp_path_factory.mktemp("odd"))
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), documents=[], benchmark=[], pages=[]
    )
    has_corpus = Path(sample_dir, "documents.parquet").exists()
    input_dirs = dict(
        zip(
            INPUTS,
            (sample_dir if has_corpus else edge_case_dir, edge_case_dir, empty_dir),
        )
    )

    def run_job(job, kind):
        return getattr(queries, job)(spark, input_dirs[kind]).toArrow()

    jobs = {
        (job, kind): partial(run_job, job, kind) for job in SQL_FILES for kind in INPUTS
    }
    return input_dirs, run_jobs_concurrently(spark, jobs)


@pytest.mark.parametrize("kind", INPUTS)
@pytest.mark.parametrize("job", sorted(SQL_FILES))
def test_job_matches_reference_sql(finished, job, kind):
    input_dirs, result = finished
    assert_same_rows(result((job, kind)), run_sql(SQL_FILES[job], input_dirs[kind]))
