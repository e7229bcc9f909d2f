"""Tests for reading input tables, ingesting raw files and writing job outputs."""

import gzip
from pathlib import Path

import pandas as pd
import pytest

from clickloom import cli, storage
from clickloom.functions.constants import MAX_CATALOGUE_ROWS, collect_catalogue
from clickloom.plans import blending, candidates, clicks, ingest
from clickloom.session import parallel_map
from clickloom.sources.lines import read_lines
from clickloom.sources.tables import SchemaError, check_schema, read_table
from tests import made_up
from tests.support import assert_same_rows, run_reference_sql, read_csv_folder


def write_files(base_dir, files, suffix=""):
    for name, lines in files.items():
        path = Path(base_dir) / (name + suffix)
        path.parent.mkdir(parents=True, exist_ok=True)
        content = "".join(line + "\n" for line in lines).encode()
        path.write_bytes(gzip.compress(content) if suffix == ".gz" else content)
    return str(base_dir)


def test_reads_test_clicks_from_csv_in_any_column_order(
    cramped, tmp_path, odd_dir, odd_tables
):
    clicks_pdf = odd_tables["test_clicks"].assign(extra="ignored")
    clicks_pdf[sorted(clicks_pdf.columns)].to_csv(
        tmp_path / "test_clicks.csv.gz", index=False
    )
    csv_df = read_table(cramped, str(tmp_path), "test_clicks")
    assert_same_rows(
        csv_df.toArrow(), read_table(cramped, odd_dir, "test_clicks").toArrow()
    )


def test_schema_mismatch_or_missing_input_raises(spark, tmp_path, odd_tables):
    invalid_pdf = odd_tables["train_clicks"].drop(columns="os").astype({"ip": "string"})
    invalid_pdf.to_parquet(tmp_path / "train_clicks.parquet", coerce_timestamps="us")
    with pytest.raises(
        SchemaError, match="ip should be bigint, but is string.*os .* missing"
    ):
        clicks.build_click_store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "valid_clicks")


def test_rebuilding_click_store_overwrites_previous_output(
    spark, odd_dir, odd_tables, tmp_path
):
    for _ in range(2):
        clicks.build_click_store(spark, odd_dir, str(tmp_path))
    stored = pd.read_parquet(tmp_path / "clicks" / "split=valid")
    assert sorted(stored.click_id) == sorted(odd_tables["valid_clicks"].click_id)


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    input_dir = write_files(
        tmp_path / "a folder", {"sub/100% +.csv": list(map(str, range(1000)))}
    )
    expected = [("sub/100% +.csv", n, str(n)) for n in range(1000)]
    assert sorted(read_lines(session, input_dir).collect()) == expected


def test_click_files_from_directory_are_loaded_or_quarantined(spark, odd_dir, tmp_path):
    csv_dir = write_files(tmp_path / "in", made_up.CLICK_FILES)
    result = ingest.ingest_click_files(
        spark, odd_dir, str(tmp_path), csv_dir=csv_dir
    ).toArrow()
    expected = run_reference_sql("ingest_click_files", odd_dir)
    file_exists = [
        name in made_up.CLICK_FILES for name in expected["file_name"].to_pylist()
    ]
    assert_same_rows(result, expected.filter(file_exists))

    quarantined = pd.read_parquet(tmp_path / "quarantine")
    expected_counts = {"bad_number": 8, "bad_time": 5, "bad_width": 1, "bad_header": 1}
    assert quarantined.status.value_counts().to_dict() == expected_counts
    assert quarantined.line[quarantined.status == "bad_width"].item() == "9011,1,1"
    assert len(pd.read_parquet(tmp_path / "clicks")) == result.num_rows - len(
        quarantined
    )


@pytest.mark.parametrize(
    "cut, valid", [(None, [0, 3]), ("2024-03-01 23:59:59", [0, 1, 2, 3])]
)
def test_prepare_labelled_log_assigns_click_ids_and_splits(
    cramped, tmp_path, cut, valid
):
    gzip_lines = [
        "ip,app,device,os,channel,click_time,is_attributed",
        "1,2,3,4,5,2024-03-02 00:00:00,1",
    ]
    plain_lines = [
        "is_attributed,click_time,note,channel,os,device,app,ip",
        *["0,2024-03-01 23:59:59,x,,,,,4294967295"] * 2,
        "2,2024-03-01 00:00:00,x,1,1,1,1,1",
        "0,2024-03-02 09:00:00,x,1,1,1,1,",
        "0,2024-02-29 09:00:00,x,1,1,1,1,7",
    ]
    write_files(tmp_path / "log", {"B.csv": gzip_lines}, ".gz")
    log_dir = write_files(tmp_path / "log", {"a.csv": plain_lines})
    result = ingest.prepare_labelled_log(cramped, log_dir, str(tmp_path), cut).orderBy(
        "click_id"
    )
    assert [
        (row.click_id, row.ip, row.app, row.is_attributed) for row in result.collect()
    ] == [
        (0, 1, 2, 1),
        (1, 4294967295, None, 0),
        (2, 4294967295, None, 0),
        (3, None, 1, 0),
        (4, 7, 1, 0),
    ]
    check_schema(cramped, str(tmp_path), "train_clicks")
    assert sorted(pd.read_parquet(tmp_path / "valid_clicks.parquet").click_id) == valid
    assert list(pd.read_parquet(tmp_path / "quarantine").status) == ["bad_number"]


def test_reads_gzip_score_files_and_reports_rejections(
    spark, odd_dir, odd_tables, tmp_path
):
    models = odd_tables["base_models"]
    gzip_models = models.assign(
        val_path=models.val_path + ".gz", test_path=models.test_path + ".gz"
    )
    input_dir = made_up.write_tables(
        odd_tables | {"base_models": gzip_models}, tmp_path / "tables"
    )
    csv_dir = write_files(tmp_path / "in", made_up.make_score_file_lines(90), ".gz")
    for job in (ingest.align_valid_score_files, ingest.ingest_test_score_files):
        result = job(spark, input_dir, str(tmp_path / job.__name__), csv_dir=csv_dir)
        assert_same_rows(result.toArrow(), run_reference_sql(job.__name__, odd_dir))

    rejected_files = pd.read_parquet(
        tmp_path / "align_valid_score_files/refused_files"
    ).set_index("model")
    assert rejected_files.loc["birch", ["found_lines", "expected_lines"]].tolist() == [
        89,
        90,
    ]
    quarantined = pd.read_parquet(tmp_path / "ingest_test_score_files/quarantine")
    assert quarantined.groupby("status").line.agg(set).to_dict() == {
        "bad_line": {"6.0,0.5", ",0.5", "7,0,5"},
        "conflict": {"2,0.5", "2,0.25", "4,0.5", "4,nan"},
    }


def test_reloading_a_model_overwrites_only_its_own_scores(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "out"
    ingest.ingest_test_score_files(spark, odd_dir, str(output_dir))
    reload_dir = write_files(tmp_path / "in", {"pred/alder.csv": ["77,0.75"]})
    ingest.ingest_test_score_files(spark, odd_dir, str(output_dir), csv_dir=reload_dir)
    stored = spark.read.parquet(str(output_dir / "scores" / "*")).collect()
    assert sorted(stored) == [
        ("alder", 77, 0.75),
        ("birch", 8, 0.125),
        ("cedar", 8, 0.125),
    ]


def test_single_file_option_writes_one_score_file_per_partition(
    spark, odd_dir, tmp_path
):
    ingest.write_score_files(spark, odd_dir, str(tmp_path), single_file=True)
    partition_dirs = list(tmp_path.glob("scores/split=*/model=*"))
    assert len(partition_dirs) == 14
    for partition_dir in partition_dirs:
        (part_file,) = partition_dir.glob("part-*.csv.gz")
        assert gzip.decompress(part_file.read_bytes()).startswith(
            b"click_id,is_attributed\n"
        )


def test_dense_rank_submission_preserves_order_of_near_equal_scores(spark, tmp_path):
    prior = pd.DataFrame({"click_id": range(4), "score": [2e-12, 1e-12, None, 2e-12]})
    data_dir = made_up.write_tables({"prior_submission": prior}, tmp_path)
    blending.dense_rank_submission(spark, data_dir, data_dir)
    submission = read_csv_folder(
        tmp_path / "submission", dtype=str, keep_default_na=False
    )
    assert list(submission.is_attributed) == [
        "0.00000002",
        "0.00000001",
        "",
        "0.00000002",
    ]


def test_apply_feature_specs_also_writes_wide_table(spark, odd_dir, tmp_path):
    candidates.apply_feature_specs(spark, odd_dir, str(tmp_path))
    predictors = storage.read_json(spark, str(tmp_path / "predictors"))["predictors"]
    assert len(predictors) == len(made_up.FEATURE_SPECS)
    assert {"LOAD", "load_", "app_", "reach.by `app`"} < set(predictors)
    assert (
        list(pd.read_parquet(tmp_path / "features").columns[-len(predictors) :])
        == predictors
    )


def test_staging_uses_checkpoint_dir_and_cleans_up_temporary_data(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    retained_df = storage.stage(session.range(3))
    with storage.short_lived_stages():
        parallel_map(session, storage.stage, [retained_df, retained_df])
        assert len(list(tmp_path.iterdir())) == 3
    assert len(list(tmp_path.iterdir())) == 1
    assert retained_df.count() == 3


def test_checkpoint_preserves_partitioning_and_cleans_up_files(spark):
    df = spark.range(20, numPartitions=3)
    with storage.checkpointed(df) as checkpointed_df:
        checkpoint_dir = Path(
            storage.absolute_path(spark, spark.sparkContext.getCheckpointDir())
        )
        active_checkpoints = set(checkpoint_dir.glob("rdd-*"))
        assert checkpointed_df.rdd.glom().collect() == df.rdd.glom().collect()
    assert len(active_checkpoints - set(checkpoint_dir.glob("rdd-*"))) == 1


def test_fingerprint_ignores_row_order_but_not_null_position(spark):
    def fingerprint(*rows):
        return storage.fingerprint(spark.createDataFrame(rows, "a int, b int"))

    assert fingerprint((1, None), (2, 3)) == fingerprint((2, 3), (1, None))
    assert fingerprint((1, None), (2, 3)) != fingerprint((None, 1), (2, 3))


def test_oversized_catalogue_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than"):
        collect_catalogue(spark.range(MAX_CATALOGUE_ROWS + 1))


def test_cli_runs_job_with_options(spark, odd_dir, tmp_path):
    cli.main(
        ["row_range", odd_dir, str(tmp_path), "--from-end", "1/2", "--length", "0.1"]
    )
    assert sorted(pd.read_parquet(tmp_path / "result").row_pos) == list(range(150, 180))
    assert "train_score_main" in cli.build_parser().format_help()
