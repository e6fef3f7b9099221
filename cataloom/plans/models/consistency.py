"""Consistency checks across a model's extracted frames. A mismatch indicates incomplete parser output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.text import lowercase_columns
from cataloom.operators.groups import union_all
from cataloom.sources.store import open_catalog
from cataloom.tables import CALC_TABLES, COLUMNS, STATISTICS, TABLES

_FINDING_CONDITIONS = {
    "unlisted_table": "column_name IS NULL AND NOT is_listed",
    "table_without_columns": "is_listed AND NOT in_schema",
    "table_without_statistics": "is_listed AND NOT in_statistics",
    "statistics_of_unknown_column": "column_name IS NOT NULL AND in_statistics AND NOT in_schema",
    "sorted_by_unknown_column": "is_sorted_by AND NOT in_schema",
}


def model_consistency(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find tables and columns that appear in one part of a model's extract but are missing from another.

    Names are compared in lowercase, and table-level findings have a null `column_name`. All sources
    are unioned and aggregated once by name, which avoids joins.
    """
    catalog = open_catalog(spark, catalog_dir)
    columns = catalog.read(COLUMNS)
    column_and_table_keys = F.expr("explode(array(column_name, NULL))")
    sources = {
        "is_listed": catalog.read(TABLES),
        "has_formula": catalog.read(CALC_TABLES),
        "in_schema": columns.withColumn("column_name", column_and_table_keys),
        "in_statistics": catalog.read(STATISTICS).withColumn(
            "column_name", column_and_table_keys
        ),
        "is_sorted_by": columns.filter("sort_by_column IS NOT NULL").withColumn(
            "column_name", F.col("sort_by_column")
        ),
    }
    findings_sql = ", ".join(
        f"if({condition}, '{finding}', NULL)"
        for finding, condition in _FINDING_CONDITIONS.items()
    )
    return (
        union_all(
            df.withColumn("source", F.lit(index))
            for index, df in enumerate(sources.values())
        )
        .filter("table_name IS NOT NULL")
        .groupBy("file_id", *lowercase_columns("table_name", "column_name"))
        .agg(
            *(
                F.expr(f"bool_or(source = {index}) AS {name}")
                for index, name in enumerate(sources)
            )
        )
        .selectExpr(
            "file_id",
            "table_name",
            "column_name",
            f"explode(array({findings_sql})) AS finding",
        )
        .filter("finding IS NOT NULL")
    )
