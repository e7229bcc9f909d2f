"""Tests for data skew, where one key, value or duplicate group holds a third of the rows."""

import pytest
from pyspark.sql.functions import bool_and, col, spark_partition_id

from clickloom.operators import specs
from clickloom.operators.duplicates import with_duplicate_flags
from clickloom.operators.features import add_features
from clickloom.operators.lookups import BROADCAST_VALUES_SETTING, left_join_lookup
from clickloom.operators.ranking import (
    with_dense_rank,
    with_position,
    with_lag,
    with_rank,
)
from clickloom.operators.slices import (
    MAX_SLICES,
    SLICE,
    SLICE_ROWS_SETTING,
    Cuts,
    find_cuts,
    rows_per_slice,
)
from tests.support import physical_plan

ROW_COUNT = 30_000
SLICE_ROWS = 250


@pytest.fixture(scope="module")
def skewed(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, str(SLICE_ROWS))
    session.conf.set(BROADCAST_VALUES_SETTING, "100")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(ROW_COUNT).selectExpr(
        "id AS click_id",
        "if(id % 3 = 0, 0, id) AS ip",
        "if(id % 3 = 0, 0, hash(id)) AS t",
    )


def make_ip_lookup(df, size):
    return df.sparkSession.range(size).selectExpr("id AS ip", "id * 2 AS doubled")


SKEW_TEST_OPERATORS = {
    "features": lambda df: add_features(
        df,
        [specs.next_gap("ip"), specs.count_distinct("t", "ip")],
        order=["t", "click_id"],
        time="t",
    ),
    "duplicates": lambda df: with_duplicate_flags(df, ["ip", "t"]),
    "position": lambda df: with_position(df, ["t", "click_id"]),
    "previous": lambda df: with_lag(df, "ip", ["t", "click_id"], "previous"),
    "rank": lambda df: with_rank(df, [], "t"),
    "dense rank": lambda df: with_dense_rank(df, "t"),
    "lookup": lambda df: left_join_lookup(df, make_ip_lookup(df, ROW_COUNT), ["ip"]),
}


@pytest.mark.parametrize("operator", SKEW_TEST_OPERATORS)
def test_largest_partition_has_under_ten_percent_of_rows(skewed, operator):
    result = (
        SKEW_TEST_OPERATORS[operator](skewed)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert result.num_rows == ROW_COUNT
    assert result["task"].to_pandas().value_counts().max() < ROW_COUNT / 10


def test_only_hot_key_is_split_and_slices_are_balanced(skewed):
    boundaries = find_cuts(skewed, ["ip"], ["t", "click_id"])
    slice_sizes = (
        boundaries.assign(skewed.where(boundaries.is_cut()))
        .groupBy("ip", SLICE)
        .count()
        .collect()
    )
    assert {row.ip for row in slice_sizes} == {0}
    assert max(row["count"] for row in slice_sizes) < 2 * SLICE_ROWS


def test_lookup_is_broadcast_only_within_threshold(skewed):
    small_join, large_join = (
        left_join_lookup(skewed, make_ip_lookup(skewed, size), ["ip"])
        for size in (50, 51)
    )
    assert "Broadcast" in physical_plan(small_join)
    assert "Broadcast" not in physical_plan(large_join)
    assert large_join.where(
        "doubled IS DISTINCT FROM if(ip < 51, ip * 2, NULL)"
    ).isEmpty()


def test_slice_assignment_handles_max_boundary_count(spark):
    df = spark.range(2 * MAX_SLICES)
    boundaries = Cuts.at(df.where("id % 2 = 1"), [], ["id"])
    assert boundaries.assign(df).agg(bool_and(col(SLICE) == col("id"))).first()[0]


def test_slice_count_is_capped_for_large_tables(spark):
    assert 10**13 // rows_per_slice(spark, 10**13) <= MAX_SLICES
