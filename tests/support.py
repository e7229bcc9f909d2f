"""Brute-force reference implementations and helpers for comparing results against them."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

import clickloom
from clickloom.session import parallel_map

SQL_FILES = {
    path.stem: path
    for package in ("plans", "streaming")
    for path in Path(clickloom.__file__).parent.glob(f"{package}/sql/*.sql")
}


def run_reference_sql(job, input_dir):
    """Run the job's reference SQL in DuckDB and return an Arrow table."""
    return run_sql(SQL_FILES[job], input_dir)


def run_sql(sql_file, input_dir):
    """Run a SQL file in DuckDB on the tables of an input folder."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql_file.read_text()).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in actual.column_names]
    frames = [table.sort_by(sort_keys).to_pandas() for table in (actual, expected)]
    pd.testing.assert_frame_equal(*frames, rtol=1e-11, atol=1e-12)


def run_jobs_concurrently(spark, jobs):
    """Run named jobs concurrently and return a result getter that re-raises a job's exception."""

    def run_job(name):
        try:
            return jobs[name](), None
        except Exception as error:
            return None, error

    outcomes = dict(zip(jobs, parallel_map(spark, run_job, jobs), strict=True))

    def get_result(name):
        result, error = outcomes[name]
        if error:
            raise error
        return result

    return get_result


def to_indexed_pandas(df, key="click_id"):
    """Convert a Spark DataFrame to pandas, indexed and sorted by ``key``."""
    return df.toArrow().to_pandas().set_index(key).sort_index()


def read_csv_folder(folder, **options):
    """Read a folder of Spark CSV part files into pandas, sorted by click_id."""
    parts = [pd.read_csv(path, **options) for path in Path(folder).glob("part-*")]
    return pd.concat([part for part in parts if len(part)]).sort_values("click_id")


def physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def auc(labels, scores):
    """Compute ROC AUC over all (positive, negative) pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def kendall(x, y):
    """Compute Kendall's tau-b over all pairs of points."""
    dx, dy = (np.sign(np.subtract.outer(np.asarray(v), np.asarray(v))) for v in (x, y))
    scale = np.sqrt(np.abs(dx).sum() * np.abs(dy).sum())
    return (dx * dy).sum() / scale if scale else np.nan


def ks(x, y):
    """Compute the two-sample Kolmogorov-Smirnov statistic by checking every threshold."""
    x, y = x.dropna().to_numpy(), y.dropna().to_numpy()
    return max(
        abs((x <= threshold).mean() - (y <= threshold).mean())
        for threshold in np.concatenate([x, y])
    )


def fit_reference_logistic(features, labels, c=1e6):
    """Fit L2-regularized logistic regression by Newton's method and return its scoring function."""

    def add_intercept(rows):
        return np.column_stack([np.asarray(rows, dtype=float), np.ones(len(rows))])

    x = add_intercept(features)
    weights, penalty = np.zeros(x.shape[1]), np.diag([1 / c] * (x.shape[1] - 1) + [0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - np.asarray(labels, dtype=float)) + penalty @ weights
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, gradient)
    return lambda rows: 1 / (1 + np.exp(-add_intercept(rows) @ weights))
