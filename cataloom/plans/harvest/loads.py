"""Standalone jobs for the harvest steps that each convert one extracted frame to a typed table.

These jobs keep the records of every scan regardless of its status, including rows that the catalog
would reject, so they are useful for debugging a file that fails to load. Each job writes its table to
`output_dir` and returns the written data. Records delivered more than once are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cataloom.operators.loaders import (
    frame_rows,
    build_raw_dumps,
    setting_rows,
    table_rows,
)
from cataloom.sources.parquet import write_result, read_inputs, read_table
from cataloom.tables import (
    CALC_TABLES,
    COLUMNS,
    MEASURES,
    PARAMETERS,
    QUERIES,
    RECORDS,
    RELATIONSHIPS,
    STATISTICS,
    Table,
)


def _read_typed_frame(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return frame_rows(read_table(spark, data_dir, RECORDS), table).distinct()


def load_model_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the tables listed by each scan, with their row counts and a flag for calculated tables."""
    scans, records = read_inputs(spark, data_dir)
    return write_result(
        table_rows(scans.dropDuplicates(["scan_id"]), records),
        "model_tables",
        output_dir,
    )


def load_model_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the columns of each scanned model, with their data type, flags and sort column."""
    return write_result(
        _read_typed_frame(spark, data_dir, COLUMNS), "model_columns", output_dir
    )


def load_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the measures of each scanned model, preserving their formulas verbatim."""
    return write_result(
        _read_typed_frame(spark, data_dir, MEASURES), "measures", output_dir
    )


def load_calculated_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load calculated table formulas, including those for tables that the scan doesn't list."""
    return write_result(
        _read_typed_frame(spark, data_dir, CALC_TABLES), "calculated_tables", output_dir
    )


def load_power_queries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the source code of every query verbatim, including queries that don't load a table."""
    return write_result(
        _read_typed_frame(spark, data_dir, QUERIES), "queries", output_dir
    )


def load_parameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the query parameters. Invalid modification timestamps become null."""
    return write_result(
        _read_typed_frame(spark, data_dir, PARAMETERS), "parameters", output_dir
    )


def load_relationships(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each model's table relationships as an edge list, including dangling references."""
    return write_result(
        _read_typed_frame(spark, data_dir, RELATIONSHIPS), "relationships", output_dir
    )


def load_column_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each column's cardinality, sizes and encoding. Unparseable numbers become null."""
    return write_result(
        _read_typed_frame(spark, data_dir, STATISTICS), "column_statistics", output_dir
    )


def load_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each model's settings as key-value pairs, whether the parser returned a frame or a list."""
    return write_result(
        setting_rows(*read_inputs(spark, data_dir)).distinct(), "metadata", output_dir
    )


def dump_raw_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serialize each frame as a JSON array, preserving cells that have no column in the typed tables."""
    return write_result(
        build_raw_dumps(read_table(spark, data_dir, RECORDS)),
        "raw_extracts",
        output_dir,
    )
