"""References and function calls in formulas. Names are matched case-insensitively within each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.formulas import (
    normalize_formula,
    extract_function_calls,
    parse_reference,
    extract_references,
)
from cataloom.operators.groups import lookup_join, union_all, with_group_totals
from cataloom.operators.ordering import with_row_number
from cataloom.session import checkpoint
from cataloom.sources.store import TableStore, open_catalog
from cataloom.tables import CALC_TABLES, COLUMNS, MEASURES, RELATIONSHIPS, STATISTICS

REFERENCE_KEY = ("file_id", "ref_table", "ref_name")
_REFERENCE_KEY_EXPRS = (
    "file_id",
    "lower(table_name) AS ref_table",
    "lower(column_name) AS ref_name",
)


def read_formulas(catalog: TableStore) -> DataFrame:
    """Read the formulas of measures and calculated tables."""
    return union_all(
        catalog.read(table).selectExpr(
            f"'{kind}' AS kind",
            f"{table.id_column} AS object_id",
            "file_id",
            "expression",
        )
        for kind, table in (("measure", MEASURES), ("calc_table", CALC_TABLES))
    )


def mentions(formulas: DataFrame) -> DataFrame:
    """Explode `expression` into one row per reference, replacing it with `ref_table` and `ref_name`."""
    passthrough_columns = [name for name in formulas.columns if name != "expression"]
    refs = formulas.select(
        *passthrough_columns,
        F.explode(extract_references("expression")).alias("mention"),
    )
    return refs.select(*passthrough_columns, *parse_reference("mention"))


def expression_references(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Count each formula's references to each column or measure, whether or not it exists."""
    return (
        mentions(read_formulas(open_catalog(spark, catalog_dir)))
        .groupBy("kind", "object_id", "ref_table", "ref_name", "file_id")
        .agg(F.count("*").alias("mentions"))
    )


def broken_references(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find references in measures to names, tables or columns that are missing from the model.

    `problem` is unknown_name for an unqualified reference, and otherwise unknown_table or
    unknown_column. A reference to a measure is valid with any table qualifier.
    """
    catalog = open_catalog(spark, catalog_dir)
    measures = catalog.read(MEASURES)
    measure_names = measures.selectExpr(
        "file_id", "lower(measure_name) AS ref_name"
    ).distinct()
    # A column can be referenced with or without its table qualifier.
    columns = catalog.read(COLUMNS).selectExpr(*_REFERENCE_KEY_EXPRS)
    column_keys = columns.withColumn(
        "ref_table", F.expr("explode(array(ref_table, NULL))")
    ).distinct()
    tables = columns.selectExpr(
        "file_id", "ref_table", "true AS table_exists"
    ).distinct()

    refs = mentions(
        measures.select("measure_id", "file_id", "measure_name", "expression")
    )
    unresolved_refs = lookup_join(
        lookup_join(refs, column_keys, REFERENCE_KEY, "anti"),
        measure_names,
        ["file_id", "ref_name"],
        "anti",
    )
    return lookup_join(
        unresolved_refs.distinct(), tables, ["file_id", "ref_table"]
    ).selectExpr(
        *("measure_id", "ref_table", "ref_name", "file_id", "measure_name"),
        """CASE WHEN ref_table IS NULL THEN 'unknown_name' WHEN table_exists THEN 'unknown_column'
                ELSE 'unknown_table' END AS problem""",
    )


def unused_columns(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find columns not used by any formula, relationship or sort order in their model, with their sizes.

    The catalog doesn't track report pages, so check those before dropping a column.
    """
    catalog = open_catalog(spark, catalog_dir)
    columns = catalog.read(COLUMNS)
    relationship_keys = catalog.read(RELATIONSHIPS).selectExpr(
        "file_id",
        "stack(2, from_table, from_column, to_table, to_column) AS (table_name, column_name)",
    )
    sort_keys = columns.filter(
        "lower(sort_by_column) != lower(column_name)"
    ).selectExpr("file_id", "table_name", "sort_by_column AS column_name")
    structural_refs = (
        relationship_keys.union(sort_keys)
        .filter("table_name IS NOT NULL")
        .selectExpr(*_REFERENCE_KEY_EXPRS)
    )
    refs = checkpoint(
        mentions(read_formulas(catalog)).select(*REFERENCE_KEY).union(structural_refs)
    )
    unqualified_refs = (
        refs.filter("ref_table IS NULL").select("file_id", "ref_name").distinct()
    )
    statistics = catalog.read(STATISTICS).selectExpr(
        *_REFERENCE_KEY_EXPRS, "statistic_id", "total_size_bytes"
    )
    usage_and_size = (
        union_all([statistics, refs])
        .groupBy(*REFERENCE_KEY)
        .agg(
            F.bool_or(F.isnull("statistic_id")).alias("is_used"),
            F.min_by("total_size_bytes", "statistic_id").alias("total_size_bytes"),
        )
    )
    keyed_columns = columns.selectExpr(
        "column_id", "table_name", "column_name", *_REFERENCE_KEY_EXPRS
    )
    unused_candidates = lookup_join(
        keyed_columns, usage_and_size, REFERENCE_KEY
    ).filter("is_used IS NOT TRUE")
    return lookup_join(
        unused_candidates, unqualified_refs, ["file_id", "ref_name"], "anti"
    ).select("column_id", "file_id", "table_name", "column_name", "total_size_bytes")


def conflicting_measures(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find measure names with multiple definitions, ranking the definition used in the most files first.

    The comparison ignores formatting, comments and identifier case.
    """
    definitions = checkpoint(
        open_catalog(spark, catalog_dir)
        .read(MEASURES)
        .filter("expression IS NOT NULL")
        .groupBy(
            F.expr("trim(lower(measure_name)) AS name_key"),
            normalize_formula("expression").alias("definition"),
        )
        .agg(
            F.min("measure_id").alias("first_measure_id"),
            F.count_distinct("file_id").alias("files"),
        )
    )
    conflicts = with_group_totals(
        definitions, ["name_key"], F.count("*").alias("variants")
    ).filter("variants > 1")
    ranked = with_row_number(
        conflicts.selectExpr("*", "-files AS rarity"),
        ["name_key"],
        ["rarity", "first_measure_id"],
    )
    return ranked.select(
        "name_key", "position", "definition", "first_measure_id", "files", "variants"
    )


def duplicate_measures(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find measures that duplicate the formula of an earlier, differently named measure in the same model.

    The comparison ignores formatting, comments and identifier case. Empty formulas are excluded.
    """
    formula_hash = F.sha2(normalize_formula("expression"), 256).alias("formula")
    hashed = (
        open_catalog(spark, catalog_dir)
        .read(MEASURES)
        .select("measure_id", "file_id", "measure_name", formula_hash)
    )
    measures = checkpoint(hashed).filter("formula != sha2('', 256)")
    original_aggs = F.min("measure_id").alias("original_id"), F.min_by(
        "measure_name", "measure_id"
    ).alias("original_name")
    return (
        with_group_totals(measures, ["file_id", "formula"], *original_aggs)
        .filter("lower(measure_name) != lower(original_name)")
        .drop("formula")
    )


def formula_function_usage(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Count the calls to each formula function, and the formulas and files that use it."""
    return (
        read_formulas(open_catalog(spark, catalog_dir))
        .withColumn("called", F.explode(extract_function_calls("expression")))
        .groupBy(
            F.upper("called").alias("function_name"), "file_id", "kind", "object_id"
        )
        .count()
        .groupBy("function_name")
        .agg(
            F.sum("count").alias("calls"),
            F.count("*").alias("expressions"),
            F.count_distinct("file_id").alias("files"),
        )
    )
