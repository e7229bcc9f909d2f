"""Streaming results match batch results regardless of micro-batch boundaries or crashes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from clickloom.operators.incremental import Blend
from clickloom.session import STATE_STORE_SETTING
from clickloom.sources.batch_table import BatchTable
from clickloom.sources.tables import FILES_PER_BATCH_SETTING
from clickloom.streaming import clicks, scores
from clickloom.streaming.runner import POLL_INTERVAL_SETTING, stateful_session
from tests import made_up
from tests.support import (
    assert_same_rows,
    auc,
    to_indexed_pandas,
    run_reference_sql,
    run_jobs_concurrently,
)

STREAMED_TABLES = {
    clicks.stream_ip_time_counts: "train_clicks",
    clicks.stream_ip_distinct_counts: "train_clicks",
    clicks.stream_duplicate_clicks: "train_clicks",
    clicks.stream_next_click: "train_clicks",
    clicks.stream_click_history: "train_clicks",
    scores.stream_blend_scores: "test_scores",
}
SECONDS_PER_YEAR = 365 * 86_400


def write_backfill_file(input_dir, table_name, rows, file_index):
    """Write an input file dated a year before the previous one to simulate a backfill."""
    temp_path = input_dir / f"{table_name}.parquet" / ".incoming"
    temp_path.parent.mkdir(exist_ok=True)
    made_up.write_table(table_name, rows, temp_path)
    mtime = input_dir.stat().st_mtime - file_index * SECONDS_PER_YEAR
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(temp_path.with_name(f"{file_index}.parquet"))


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash after the sink write."""
    last_commit = max((output_dir / "checkpoint" / "commits").glob("[0-9]"))
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink()


@pytest.fixture(scope="module")
def interrupted(spark, odd_tables, tmp_path_factory):
    def run_with_replay(job, table_name, input_dir, output_dir):
        session = spark.newSession()
        session.conf.unset(STATE_STORE_SETTING)
        session.conf.set(FILES_PER_BATCH_SETTING, "1")
        session.conf.set("spark.sql.shuffle.partitions", "2")
        made_up.write_tables({"base_models": odd_tables["base_models"]}, input_dir)
        rows = odd_tables[table_name].sample(frac=1, random_state=0)
        if job is clicks.stream_click_history:
            rows = rows.sort_values("click_id")
        batches = [
            rows.iloc[indices] for indices in np.array_split(np.arange(len(rows)), 3)
        ]

        write_backfill_file(input_dir, table_name, batches[0], 0)
        write_backfill_file(input_dir, table_name, batches[1], 1)
        job(session, str(input_dir), str(output_dir))
        delete_last_commit(output_dir)
        write_backfill_file(input_dir, table_name, batches[2], 2)
        return job(session, str(input_dir), str(output_dir)).toArrow()

    make_temp_dir = tmp_path_factory.mktemp
    jobs = {
        job: partial(
            run_with_replay, job, table_name, make_temp_dir("in"), make_temp_dir("out")
        )
        for job, table_name in STREAMED_TABLES.items()
    }
    return run_jobs_concurrently(spark, jobs)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_after_backfill_and_replay(interrupted, odd_dir, job):
    assert_same_rows(interrupted(job), run_reference_sql(job.__name__, odd_dir))


def test_stateful_session_uses_rocksdb_without_modifying_caller_session(spark):
    session = spark.newSession()
    session.conf.unset(STATE_STORE_SETTING)
    session.conf.set(FILES_PER_BATCH_SETTING, "3")
    stream_session = stateful_session(session)
    assert "RocksDB" in stream_session.conf.get(STATE_STORE_SETTING)
    assert stream_session.conf.get(FILES_PER_BATCH_SETTING) == "3"
    assert session.conf.get(STATE_STORE_SETTING, None) is None


def test_completed_blends_are_removed_from_pending_table(spark, tmp_path):
    blend = Blend(spark, str(tmp_path), ["a", "b"])
    batches = [
        [(1, "a", 0.25), (2, "a", 0.5), (3, "a", 0.0), (3, "b", 1.0)],
        [(1, "b", 0.5)],
    ]
    for batch_id, rows in enumerate(batches):
        blend.add(
            str(batch_id),
            spark.createDataFrame(rows, "click_id long, model string, score double"),
        )
    assert sorted(blend.table.read().collect()) == [(1, 0.375), (3, 0.5)]
    assert blend.pending.read().collect() == [(2, {"a": 0.5, "b": None})]


def test_click_history_recovers_from_crash_between_table_writes(
    spark, odd_tables, tmp_path, monkeypatch
):
    rows = odd_tables["train_clicks"].sort_values("click_id")
    run_stream = partial(
        clicks.stream_click_history, spark, str(tmp_path), str(tmp_path / "out")
    )
    write_backfill_file(tmp_path, "train_clicks", rows[:150], 0)
    original_write = BatchTable.write

    def fail_on_ip_state_write(table, batch, changes):
        if table.folder.endswith("before_by_ip"):
            raise OSError("made-up failure")
        original_write(table, batch, changes)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "write", fail_on_ip_state_write)
        run_stream()
    write_backfill_file(tmp_path, "train_clicks", rows[150:], 1)
    assert_same_rows(
        run_stream().toArrow(), run_reference_sql("stream_click_history", tmp_path)
    )

    write_backfill_file(tmp_path, "train_clicks", rows[:5], 2)
    with pytest.raises(StreamingQueryException, match="click_id order"):
        run_stream()


def test_polling_stream_processes_files_added_while_running(
    spark, odd_tables, tmp_path
):
    session = spark.newSession()
    rows = odd_tables["train_clicks"]
    output_dir = tmp_path / "out"
    session.conf.set(POLL_INTERVAL_SETTING, "100 milliseconds")
    (tmp_path / "train_clicks.parquet").mkdir()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            clicks.stream_ip_distinct_counts, session, str(tmp_path), str(output_dir)
        )
        for batch_id, batch in enumerate([rows[:100], rows[100:]]):
            write_backfill_file(tmp_path, "train_clicks", batch, batch_id)
            commit_path = output_dir / "checkpoint" / "commits" / str(batch_id)
            deadline = time.monotonic() + 120
            while not (
                commit_path.exists() or future.done() or time.monotonic() > deadline
            ):
                time.sleep(0.1)
        for query in session.streams.active:
            query.stop()
    expected = run_reference_sql("stream_ip_distinct_counts", tmp_path)
    assert_same_rows(future.result().toArrow(), expected)


def test_new_clicks_are_scored_exactly_once_with_saved_model(
    spark, learnable_tables, tmp_path
):
    input_dir = made_up.write_tables(
        {"train_clicks": learnable_tables["train_clicks"]}, tmp_path
    )
    valid_pdf = learnable_tables["valid_clicks"]
    output_dir = tmp_path / "out"
    write_backfill_file(tmp_path, "valid_clicks", valid_pdf, 0)
    first_scores = to_indexed_pandas(
        scores.stream_score_clicks(spark, input_dir, str(output_dir))
    ).score
    model_files = set(output_dir.glob("model/**/part-*"))
    assert auc(valid_pdf.is_attributed, first_scores[valid_pdf.click_id]) > 0.75

    copied_pdf = valid_pdf.assign(click_id=valid_pdf.click_id + 10**6, is_attributed=0)
    write_backfill_file(tmp_path, "valid_clicks", copied_pdf, 1)
    all_scores = to_indexed_pandas(
        scores.stream_score_clicks(spark, input_dir, str(output_dir))
    ).score
    assert all_scores.tolist() == first_scores.tolist() * 2
    assert set(output_dir.glob("model/**/part-*")) == model_files
