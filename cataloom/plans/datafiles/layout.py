"""Column and storage metadata for plain Parquet tables, read only from their footers."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.sources.footers import read_footers
from cataloom.sources.parquet import write_result, table_path

log = logging.getLogger(__name__)

DATA_TABLES = (
    "customer",
    "orders",
    "lineitem",
    "part",
    "supplier",
    "events",
    "documents",
    "embeddings",
)


def _write_footers(
    spark: SparkSession, data_dir: str, tables: Sequence[str], output_dir: str | None
) -> DataFrame:
    """Write the `file_footers` table, including unreadable files, and return the rows for readable files."""
    paths = {name: table_path(data_dir, name) for name in tables}
    footers = write_result(read_footers(spark, paths), "file_footers", output_dir)
    if failure := footers.filter("error IS NOT NULL").first():
        log.warning(
            "Some data files could not be read, such as %s: %s",
            failure.file_path,
            failure.error,
        )
    return footers.filter("error IS NULL")


def catalog_data_files(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = DATA_TABLES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each table's columns with their position, data type and the table's row count."""
    return (
        _write_footers(spark, data_dir, tables, output_dir)
        .groupBy("table_name", "column_name", "position", "data_type")
        .agg(F.sum("row_count").alias("table_row_count"))
    )


def data_file_storage(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = DATA_TABLES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each column's compressed size, split into dictionary and data bytes, and its encodings."""
    size_aggregates = [
        F.sum(name).alias(name)
        for name in ("total_size_bytes", "dictionary_size_bytes")
    ]
    return (
        _write_footers(spark, data_dir, tables, output_dir)
        .filter("chunks > 0")
        .groupBy("table_name", "column_name")
        .agg(
            *size_aggregates,
            F.expr("sum(total_size_bytes - dictionary_size_bytes) AS data_size_bytes"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(encodings)))) AS encodings"
            ),
        )
    )
