"""Row counts for catalog tables. Tables are loaded with `read_table`, and at most `file_id` is scanned."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.operators.groups import union_all
from cataloom.tables import TYPED_TABLES, Table

Reader = Callable[[Table], DataFrame]


def row_counts(
    read_table: Reader, tables: Sequence[Table], count_column: str
) -> DataFrame:
    """Return each `table_name` with its row count in `count_column`, including empty tables."""
    table_indices = union_all(
        read_table(table).selectExpr(f"{index} AS number")
        for index, table in enumerate(tables)
    )
    counts = table_indices.selectExpr(
        *(
            f"count_if(number = {index}) AS {table.name}"
            for index, table in enumerate(tables)
        )
    )
    return counts.unpivot([], counts.columns, "table_name", count_column)


def rows_per_file(
    read_table: Reader, tables: Iterable[Table] = TYPED_TABLES
) -> DataFrame:
    """Return the `row_count` per `table_name` and `file_id`."""
    file_ids = union_all(
        read_table(table).selectExpr(f"'{table.name}' AS table_name", "file_id")
        for table in tables
    )
    return file_ids.groupBy("table_name", "file_id").agg(
        F.count("*").alias("row_count")
    )


def with_child_rows(files: DataFrame, read_table: Reader) -> DataFrame:
    """Add `child_rows`, each file's total row count across the typed child tables."""
    file_ids = union_all(read_table(table).select("file_id") for table in TYPED_TABLES)
    counts = file_ids.groupBy("file_id").agg(F.count("*").alias("child_rows"))
    return files.join(counts, "file_id", "left").fillna(0, ["child_rows"])
