"""Arrow helpers for passing wide rows to Python workers as a few array columns.

Spark recomputes the size of every field in an Arrow batch after each row. With dozens of fields,
that costs more than writing them, so numeric columns of the same type are packed into one array.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnull, struct, when
from pyspark.sql.types import NumericType, StructType

from clickloom.functions.keys import quoted

Batches = Iterator[pa.RecordBatch]


def map_wide_rows(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Run ``df.mapInArrow`` with numeric columns packed. ``transform`` receives them unpacked."""
    input_schema = df.schema

    def unpack_and_transform(batches: Batches) -> Batches:
        return transform(
            pa.record_batch(_unpack_columns(batch.columns, input_schema))
            for batch in batches
        )

    return df.select(*_pack_columns(input_schema)).mapInArrow(
        unpack_and_transform, schema
    )


def coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_rows`` rows. The last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_transposed_matrix(arrays: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert arrays of ``length`` non-null doubles to a ``(length, len(arrays))`` matrix."""
    chunks = arrays.chunks if isinstance(arrays, pa.ChunkedArray) else [arrays]
    blocks = [
        chunk.flatten().to_numpy().reshape(len(chunk), length).T for chunk in chunks
    ]
    return np.concatenate(blocks, axis=1, out=np.empty((length, len(arrays))))


def _group_columns_by_type(schema: StructType) -> list[list[str]]:
    """Group numeric column names by data type. Each non-numeric column gets its own group."""
    groups = defaultdict(list)
    for field in schema:
        is_numeric = isinstance(field.dataType, NumericType)
        groups[field.dataType if is_numeric else field.name].append(field.name)
    return list(groups.values())


def _pack_columns(schema: StructType, parent_path: str | None = None) -> list[Column]:
    """Pack each column group into a single column.

    A null struct is encoded as a flag plus empty arrays, because null arrays are slow.
    """
    columns = []
    for names in _group_columns_by_type(schema):
        paths = [
            f"{parent_path}.{quoted(name)}" if parent_path else quoted(name)
            for name in names
        ]
        data_type = schema[names[0]].dataType
        column = col(paths[0])
        if isinstance(data_type, StructType):
            column = struct(
                column.isNull().alias("absent"), *_pack_columns(data_type, paths[0])
            )
        elif len(names) > 1 and parent_path:
            column = when(isnull(parent_path), array()).otherwise(array(*paths))
        elif len(names) > 1:
            column = array(*paths)
        columns.append(column.alias(f"bundle_{len(columns)}"))
    return columns


def _unpack_columns(
    columns: Sequence[pa.Array], schema: StructType
) -> dict[str, pa.Array]:
    unpacked = {}
    for names, column in zip(_group_columns_by_type(schema), columns, strict=True):
        if isinstance(data_type := schema[names[0]].dataType, StructType):
            null_mask, *packed_fields = column.flatten()
            fields = _unpack_columns(packed_fields, data_type).values()
            unpacked[names[0]] = pa.StructArray.from_arrays(
                fields, data_type.names, mask=null_mask
            )
        elif len(names) > 1:
            offsets = column.offsets.to_numpy()
            starts = offsets[:-1]
            is_empty = np.diff(offsets) == 0
            for i, name in enumerate(names):
                unpacked[name] = column.values.take(pa.array(starts + i, mask=is_empty))
        else:
            unpacked[names[0]] = column
    return {name: unpacked[name] for name in schema.names}
