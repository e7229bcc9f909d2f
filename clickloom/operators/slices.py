"""Split skewed groups into ordered slices for window operations.

A window processes each group in a single task, and adaptive query execution cannot split it. Groups
too large for one task are therefore range-partitioned by their sort order. Windows run per slice,
and per-slice summaries carry state across slice boundaries.

Cut points come from a bounded sample and are embedded in the plan as literals. Sampling therefore
affects only load balancing, never results, and slice assignment is deterministic on task retries.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, get, lit, row_number, struct, when
from pyspark.sql.types import StructType

from clickloom.functions.constants import struct_array_literal
from clickloom.functions.keys import UNKEYED_HASH, key_hash, non_foldable_zero

SLICE = "_slice"
SLICE_ROWS_SETTING = "spark.clickloom.sliceRows"

MIN_SLICE_ROWS = 12_500
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 64

# A task buffers all its rows in memory, once per sort.
TASK_BYTES_SETTING = "spark.clickloom.taskBytes"
TASK_BYTES = 128 * 2**20

# Enough to balance load across about 8,000 cores while keeping the cut points to about 1 MB.
MAX_SLICES = 32_768


@dataclass(frozen=True)
class Cuts:
    """Sorted cut points, each a group key hash followed by the sort column values.

    ``load`` is the total data size as a multiple of the per-task memory budget.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    point_type: StructType
    points: Sequence[tuple] = ()
    load: float = 1

    @classmethod
    def at(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Cuts":
        """Collect ``rows`` to the driver as cut points. The caller must limit the row count."""
        points_df = rows.select(_sort_key_struct(keys, order).alias("point"))
        points = [tuple(row.point) for row in points_df.collect()]
        sorted_points = sorted(
            points, key=lambda point: [(v is not None, v) for v in point]
        )
        point_type = points_df.schema["point"].dataType.toNullable()
        return cls(tuple(keys), tuple(order), point_type, sorted_points)

    @property
    def tasks(self) -> int:
        """The minimum number of tasks needed to stay within the per-task memory budget."""
        return math.ceil(self.load)

    @property
    def sliced_tasks(self) -> int:
        """The number of tasks needed so that each processes only a few slices."""
        return math.ceil(len(self.points) / SLICES_PER_TASK) if self.tasks > 1 else 1

    def pooled(self) -> "Cuts":
        """Merge the cut points of all groups into one global set that applies to every row."""
        points = sorted({(UNKEYED_HASH, *point[1:]) for point in self.points})
        return Cuts((), self.order, self.point_type, points, self.load)

    def per_group(self) -> Counter:
        """Count the cut points in each sliced group, by group key hash."""
        return Counter(point[0] for point in self.points)

    def is_cut(self) -> Column:
        """Return a predicate matching rows that belong to a sliced group."""
        return key_hash(self.keys).isin(*self.per_group())

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column: 0 for unsliced groups, otherwise increasing in sort order.

        Rows equal to a cut point get a dedicated odd-numbered slice, so a heavily tied value never
        shares a slice with other values.
        """
        if not self.points:
            return rows.withColumn(SLICE, non_foldable_zero([*self.keys, *self.order]))

        def get_point(points: Sequence[tuple], index: Column) -> Column:
            return get(struct_array_literal(points, self.point_type), index)

        # Binary search for the number of cut points at or before the row, one bit per projection.
        # Unlike a loop in a higher-order function, this supports code generation.
        point, position = col("_point"), col(SLICE)
        sort_key = _sort_key_struct(self.keys, self.order).cast(self.point_type)
        rows = rows.withColumns({"_point": sort_key, SLICE: lit(0)})
        for bit in reversed(range(len(self.points).bit_length())):
            midpoint = get_point(self.points[2**bit - 1 :: 2 ** (bit + 1)], position)
            rows = rows.withColumn(
                SLICE, 2 * position + when(midpoint <= point, 1).otherwise(0)
            )
        is_cut_point = (
            get_point(self.points, position - 1).eqNullSafe(point).cast("int")
        )
        slice_id = when(self.is_cut(), 2 * position - is_cut_point).otherwise(0)
        return rows.withColumn(SLICE, slice_id).drop("_point")


def is_single_value_slice(slice_id: Column) -> Column:
    """Return a predicate matching slices whose rows all equal a single cut point."""
    return slice_id.bitwiseAND(1) == 1


def needs_repartition(rows: DataFrame, min_partitions: int) -> bool:
    """Check whether ``min_partitions`` exceeds the shuffle parallelism that Spark guarantees.

    By default, Spark creates one task per core, then sizes tasks by compressed bytes up to a fixed
    maximum partition count. Neither rule limits per-task memory.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min_partitions > min(
        spark.sparkContext.defaultParallelism, shuffle_partitions
    )


def repartition_if_large(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Apply :func:`repartition_by_keys` to large inputs and return others unchanged."""
    return (
        repartition_by_keys(rows, tasks, *keys)
        if needs_repartition(rows, tasks)
        else rows
    )


def repartition_by_keys(rows: DataFrame, min_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into at least ``min_partitions`` partitions.

    The count is rounded up to a multiple of the core count to avoid idle cores in the last wave.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(math.ceil(min_partitions / num_cores) * num_cores, *keys)


def repartition_by_size(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Apply :func:`repartition_if_large`, sized for about ``row_count`` rows.

    Intended for joins and aggregations with few rows per key.
    """
    max_task_rows = rows_per_task(rows.sparkSession, len(rows.columns))
    return repartition_if_large(rows, math.ceil(row_count / max_task_rows), *keys)


def find_cuts(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
    added_columns: int = 0,
) -> Cuts:
    """Find groups too large for one task and compute cut points that split them evenly.

    Regardless of table size, there are at most about ``MAX_SLICES`` cut points, with
    ``SAMPLES_PER_SLICE`` sampled rows each. Task sizing allows for ``added_columns`` extra columns.
    """
    row_count = rows.count() if row_count is None else row_count
    num_columns = len(rows.columns) + added_columns
    slice_rows = rows_per_slice(rows.sparkSession, row_count, num_columns)
    load = row_count / rows_per_task(rows.sparkSession, num_columns)
    rows = rows.select(*dict.fromkeys([*keys, *order]))
    if row_count <= SLICES_PER_TASK * slice_rows:
        return replace(Cuts.at(rows.limit(0), keys, order), load=load)

    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    sample = rows.sample(samples_per_slice / slice_rows, seed=0)
    window = Window.partitionBy(*keys, non_foldable_zero(rows.columns)).orderBy(
        *(order or keys)
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_oversized = (
        count("*").over(unbounded_window) > SLICES_PER_TASK * samples_per_slice
    )
    is_slice_end = row_number().over(window) % samples_per_slice == 0
    boundaries = sample.withColumn("_cut", is_oversized & is_slice_end).filter("_cut")
    return replace(Cuts.at(boundaries, keys, order), load=load)


def rows_per_task(spark: SparkSession, num_columns: int) -> int:
    """How many rows of numbers fit ``spark.clickloom.taskBytes`` in a sort."""
    budget_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(TASK_BYTES)))
    return max(budget_bytes // (8 * num_columns + 24), 1)


def rows_per_slice(spark: SparkSession, row_count: int, num_columns: int = 1) -> int:
    """Return the target slice size: ``spark.clickloom.sliceRows``, or a fraction of a task's rows.

    An unsliced group uses at most half a task's budget, since it shares the task with other groups.
    """
    rows_per_core = row_count // spark.sparkContext.defaultParallelism
    max_group_rows = min(rows_per_core, rows_per_task(spark, num_columns) // 2)
    default_size = max(max_group_rows // SLICES_PER_TASK, MIN_SLICE_ROWS)
    return max(
        int(spark.conf.get(SLICE_ROWS_SETTING, str(default_size))),
        row_count // MAX_SLICES,
    )


def _sort_key_struct(keys: Sequence[str], order: Sequence[str]) -> Column:
    sort_columns = [col(name).alias(f"order_{i}") for i, name in enumerate(order)]
    return struct(key_hash(keys).alias("group"), *sort_columns)
