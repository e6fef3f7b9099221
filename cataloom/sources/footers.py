"""Read Parquet footers on executors without reading any data pages."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cataloom.operators.tasks import map_partitions
from cataloom.sources.folders import (
    Storage,
    absolute_path,
    list_files,
    repartition_paths,
)

FOOTER_SCHEMA = """
    table_name string, file_path string, error string,
    column_name string, position int, data_type string, row_count bigint,
    chunks int, total_size_bytes bigint, dictionary_size_bytes bigint, encodings array<string>
"""

# Maps Arrow primitive types to Spark types. Spark has no unsigned integers and widens them on read.
_SPARK_TYPES = {
    "bool": "boolean",
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "decimal(20,0)",
    "large_string": "string",
    "string_view": "string",
    "large_binary": "binary",
    "binary_view": "binary",
    "fixed_size_binary": "binary",
    "date32": "date",
    "date64": "date",
    "duration": "bigint",
}


def read_footers(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Return footer metadata, one row per data file and top-level column. `tables` maps names to paths.

    An unreadable file produces a single row with `error` set instead.
    """
    names_by_root = {absolute_path(spark, path): name for name, path in tables.items()}

    def read_partition(files: Iterator[tuple]) -> Iterator[tuple]:
        storage = Storage()
        for root, path in files:
            try:
                with storage.open(path) as file:
                    rows = [
                        (None, *column)
                        for column in _describe_columns(pq.read_metadata(file))
                    ]
            except (OSError, pa.ArrowException) as error:
                rows = [(str(error), *[None] * 8)]
            yield from ((names_by_root[root], path, *row) for row in rows)

    # Skip names that start with a dot or an underscore, which writers use for marker and temp files.
    data_files = list_files(spark, list(names_by_root)).filter(
        "substr(file_path, length(root) + 1) NOT RLIKE '/[._]'"
    )
    return map_partitions(
        repartition_paths(data_files.select("root", "file_path")),
        read_partition,
        FOOTER_SCHEMA,
    )


def _describe_columns(footer: pq.FileMetaData) -> Iterator[tuple]:
    row_groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
    leaf_offset = 0
    for position, field in enumerate(footer.schema.to_arrow_schema()):
        leaf_indices = range(
            leaf_offset, leaf_offset := leaf_offset + _leaf_count(field.type)
        )
        chunks = [row_group.column(i) for row_group in row_groups for i in leaf_indices]
        yield (
            field.name,
            position,
            _to_spark_type(
                field.type,
                (footer.schema.column(i).physical_type for i in leaf_indices),
            ),
            footer.num_rows,
            len(chunks),
            sum(chunk.total_compressed_size for chunk in chunks),
            sum(
                max(c.data_page_offset - c.dictionary_page_offset, 0)
                for c in chunks
                if c.has_dictionary_page
            ),
            sorted({encoding for chunk in chunks for encoding in chunk.encodings}),
        )


def _leaf_count(kind: pa.DataType) -> int:
    return sum(_leaf_count(kind.field(i).type) for i in range(kind.num_fields)) or 1


def _to_spark_type(kind: pa.DataType, physical_types: Iterator[str]) -> str:
    """Convert an Arrow type to a Spark type string; `physical_types` yields each leaf's Parquet type in order."""
    if pa.types.is_struct(kind):
        return f"struct<{','.join(f'{field.name}:{_to_spark_type(field.type, physical_types)}' for field in kind)}>"
    if pa.types.is_map(kind):
        return f"map<{_to_spark_type(kind.key_type, physical_types)},{_to_spark_type(kind.item_type, physical_types)}>"
    if pa.types.is_nested(kind):
        return f"array<{_to_spark_type(kind.value_type, physical_types)}>"
    if pa.types.is_dictionary(kind):
        return _to_spark_type(kind.value_type, physical_types)
    physical_type = next(physical_types)
    if pa.types.is_timestamp(kind):
        return "timestamp" if kind.tz or physical_type == "INT96" else "timestamp_ntz"
    if pa.types.is_decimal(kind):
        return f"decimal({kind.precision},{kind.scale})"
    return _SPARK_TYPES.get(str(kind).partition("[")[0], str(kind))
