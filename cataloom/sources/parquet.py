"""Read and write plain Parquet tables at `<folder>/<name>.parquet`, either a single file or a folder of files."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cataloom.session import new_scratch_path
from cataloom.sources.filesystem import FileSystem
from cataloom.tables import RECORDS, SCANS, Table


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, table: Table) -> bool:
    return FileSystem(spark, folder).exists(table_path(folder, table.name))


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, without schema inference."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table.name))


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read a harvest's raw input tables: file scans and parsed records."""
    return read_table(spark, data_dir, SCANS), read_table(spark, data_dir, RECORDS)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    null_columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in table.fields
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def literal_rows(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame whose columns are small driver-side lists, such as a job's table names."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` to a path that must not exist yet, and return a DataFrame that reads it back."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_result(df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Write a job's result as table `name` in `output_dir`, defaulting to a new shared scratch folder."""
    return write_table(
        df, table_path(output_dir or new_scratch_path(df.sparkSession, name), name)
    )
