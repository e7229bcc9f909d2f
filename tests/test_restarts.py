"""Test that persisted state stays consistent across reruns and interrupted writes."""

import pytest
from pyspark.sql.functions import col, lit

from clickloom import storage
from clickloom.operators import specs
from clickloom.operators.features import add_features
from clickloom.operators.incremental import NextClicks
from clickloom.plans import refresh
from clickloom.sources.batch_table import BUCKETS_SETTING, BatchTable
from clickloom.sources.feature_store import load_or_compute
from clickloom.sources.tables import CLICK_KEY, read_clicks
from tests.support import assert_same_rows, run_reference_sql, physical_plan


def test_upserts_keep_latest_record_after_compaction(spark, tmp_path):
    schema = "key int, value string"
    table = BatchTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    assert table.read().isEmpty()
    batches = {
        "one": [(1, "a"), (2, "a"), (None, "a")],
        "two-b/c": [(2, None), (None, "b")],
        "three": [(3, "c")],
        "four": [(1, "d")],
    }
    for name, rows in batches.items():
        table.write(name, spark.createDataFrame(rows, schema))
    table.write("two-b/c", spark.createDataFrame([(9, "ignored")], schema))

    assert set(table.read().collect()) == {(1, "d"), (2, None), (3, "c"), (None, "b")}
    assert {
        file.split("/")[-3].split("-")[-1] for file in table.read().inputFiles()
    } == {
        "three",
        "four",
    }


def test_small_batch_reads_and_compacts_only_affected_bucket(spark, tmp_path):
    def open_table(num_buckets):
        session = spark.newSession()
        session.conf.set(BUCKETS_SETTING, str(num_buckets))
        options = {"bucket_by": ["id"], "deleted": "value < 0", "compact_every": 1}
        return BatchTable(
            session, str(tmp_path), "id long, value long", ["id"], **options
        )

    open_table(4).write("all", spark.range(400).withColumn("value", col("id")))
    table = open_table(64)
    lookup_keys = spark.range(7, 8)
    matched_df = table.read_matching(lookup_keys)
    assert matched_df.collect() == [(7, 7)]
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (1, 4)

    bucket_df = spark.range(400).filter("pmod(xxhash64(id), 4) = pmod(xxhash64(7L), 4)")
    table.write("gone", bucket_df.withColumn("value", lit(-1)))
    (compacted_dir,) = tmp_path.glob("*-gone/*=*")
    assert spark.read.parquet(str(compacted_dir)).count() == 1
    assert table.read().count() == 400 - bucket_df.count()


def test_next_click_gaps_are_correct_when_scan_skips_closed_gaps(
    spark, odd_dir, tmp_path
):
    clicks = storage.stage(read_clicks(spark, odd_dir, ["train"]))
    gaps = NextClicks(spark, str(tmp_path))
    is_late = col("click_id") % 10 == 0
    daily_filters = [~is_late & (col("day") == day) for day in (28, 29, 1, 2)]
    for batch_id, batch_filter in enumerate([*daily_filters, is_late]):
        gaps.add(str(batch_id), clicks.filter(batch_filter))
    expected = run_reference_sql("stream_next_click", odd_dir)
    assert_same_rows(gaps.read().select("click_id", "next_gap").toArrow(), expected)


@pytest.mark.parametrize(
    "job", [refresh.refresh_group_stats, refresh.refresh_next_click]
)
def test_refresh_resumes_after_interrupted_batch(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path), ["train", "valid"])
    (success_marker,) = tmp_path.glob("*/*-valid/_SUCCESS")
    success_marker.unlink()
    first_batch_files = set(tmp_path.glob("*/*-train/*/part-*"))

    result = job(spark, odd_dir, str(tmp_path), ["train", "valid", "test", "valid"])
    assert_same_rows(result.toArrow(), run_reference_sql(job.__name__, odd_dir))
    assert set(tmp_path.glob("*/*-train/*/part-*")) == first_batch_files
    (last_batch_dir,) = tmp_path.glob("*/*-test")
    assert (
        first_batch_files
        and 0 < spark.read.parquet(str(last_batch_dir)).count() < result.count()
    )


def test_group_stats_are_independent_of_batch_order(spark, odd_dir):
    result = refresh.refresh_group_stats(
        spark, odd_dir, batches=["test", "train", "valid"]
    )
    assert_same_rows(
        result.toArrow(), run_reference_sql("refresh_group_stats", odd_dir)
    )


def test_feature_store_reuses_only_committed_entries_for_same_input(
    spark, odd_dir, tmp_path
):
    def assert_stored_features(clicks, feature_specs, reused):
        stored = load_or_compute(clicks, feature_specs, str(tmp_path))
        expected = add_features(clicks, feature_specs).select(
            *CLICK_KEY, *[s.name for s in feature_specs]
        )
        assert stored.reused == reused
        plan = physical_plan(stored.table)
        assert plan.count("Exchange") <= 1 and "Join" not in plan
        assert_same_rows(stored.table.toArrow(), expected.toArrow())

    clicks = storage.stage(read_clicks(spark, odd_dir))
    feature_specs = [
        specs.cumcount("ip"),
        specs.count_distinct("app", "ip"),
        specs.next_gap("ip"),
    ]
    assert_stored_features(clicks, feature_specs, reused=[])

    (success_marker,) = tmp_path.glob("*/uniq-*/_SUCCESS")
    success_marker.unlink()
    modified_specs = [*feature_specs[:2], specs.next_gap("ip", horizon=0)]
    assert_stored_features(clicks, modified_specs, reused=["before_by_ip"])
    assert_stored_features(
        clicks, feature_specs, reused=[spec.name for spec in feature_specs]
    )
    assert_stored_features(clicks.filter("click_id > 0"), feature_specs, reused=[])
