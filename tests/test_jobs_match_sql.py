"""Check that each job with a reference SQL file returns the same rows as that query in DuckDB."""

from functools import partial

import pytest

from clickloom.cli import discover_jobs
from tests.support import (
    SQL_FILES,
    assert_same_rows,
    run_reference_sql,
    run_jobs_concurrently,
)

FIXTURES_BY_SCENARIO = {
    "sample data": ("spark", "sample_dir"),
    "odd rows in slices": ("cramped", "odd_dir"),
    "empty tables": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module", params=FIXTURES_BY_SCENARIO)
def finished(request):
    session, input_dir = map(
        request.getfixturevalue, FIXTURES_BY_SCENARIO[request.param]
    )

    def run_job(name):
        return discover_jobs()[name](session, input_dir).toArrow()

    return input_dir, run_jobs_concurrently(
        session, {name: partial(run_job, name) for name in SQL_FILES}
    )


@pytest.mark.parametrize("job", sorted(SQL_FILES))
def test_job_matches_reference_sql(finished, job):
    input_dir, get_result = finished
    assert_same_rows(get_result(job), run_reference_sql(job, input_dir))
