"""Wide rows reach Python UDFs intact, packed so the field count does not grow with row width."""

import re

from clickloom.functions.arrow import map_wide_rows
from clickloom.models.blocks import Tree
from clickloom.models.inputs import Encoding
from clickloom.models.trees import BoostedTrees
from tests.support import physical_plan


def count_udf_input_columns(df, udf_name):
    """Return the number of columns passed to a Python UDF in the physical plan."""
    return re.search(rf"{udf_name}\((.*?)\)#", physical_plan(df))[1].count("#")


def test_packed_rows_preserve_values_types_and_nulls(spark):
    df = spark.range(50, numPartitions=2).selectExpr(
        "id",
        *[f"nullif(int(id % {n}), 1) AS `code.{n}`" for n in range(2, 12)],
        "9223372036854775807 - id AS large",
        "nullif(string(id), '3') AS note",
        "if(id > 30, named_struct('a', id, 'b', id / 7, 'c', nullif(id, 40)), NULL) AS rare",
    )
    result = map_wide_rows(df, lambda batches: batches, df.schema.toNullable())
    assert count_udf_input_columns(result, "MapInArrow run") == 4
    assert result.collect() == df.collect()


def test_tree_scoring_passes_features_as_single_array(spark):
    model = BoostedTrees(
        Encoding(["id", "b"]), [Tree([(1, 1, 0.5)], [0.0, 0.0, 0.0, 800.0])]
    )
    scored_df = model.score(spark.range(4).selectExpr("id", "nullif(id % 3, 2) AS b"))
    assert "install_probability(array(" in physical_plan(scored_df)
    assert [row.score for row in scored_df.collect()] == [0.5, 1, 0.5, 0.5]
