"""DataFrame and SparkSession helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline

from clickloom.functions.keys import unique_column_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once even if they are filtered on."""
    fields = inline(array(struct))
    temp_col = unique_column_name(df, "fields")
    # The generator blocks predicate pushdown, so filters cannot duplicate the expression.
    struct_df = df.withColumn(temp_col, explode(array(struct)))
    field_exprs = {field: col(temp_col)[field] for field in df.select(fields).columns}
    return struct_df.withColumns(field_exprs).drop(temp_col)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark deletes unused shuffle files before its 30-minute periodic GC."""
    spark._jvm.System.gc()
