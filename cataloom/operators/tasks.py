"""Arrow helpers for the few steps that run Python inside Spark tasks, such as opening a file."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 5_000


def to_arrow_struct(schema: str) -> pa.StructType:
    """Convert a Spark DDL schema to an Arrow struct type."""
    return pa.struct(to_arrow_schema(StructType.fromDDL(schema)))


def to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(_to_pylist, batch.columns))


def _to_pylist(column: pa.Array) -> list:
    # Converting through NumPy is much faster than Arrow's own conversion, but NumPy has no nullable integers.
    dtype = column.type
    if (
        pa.types.is_string(dtype)
        or pa.types.is_boolean(dtype)
        or (pa.types.is_integer(dtype) and not column.null_count)
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def to_batches(rows: Iterable[tuple], kind: pa.StructType) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, BATCH_ROWS):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, kind))


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to reduce Spark's per-batch overhead."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition, streaming input and output as Arrow batches."""
    row_type = to_arrow_struct(schema)
    return df.mapInArrow(
        lambda batches: to_batches(func(to_tuples(batches)), row_type), schema
    )
