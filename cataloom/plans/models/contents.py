"""Reports on the contents of cataloged models: overviews, document exports and search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.text import has_content
from cataloom.operators.groups import first_per_key, lookup_join, union_all
from cataloom.operators.loaders import NONE_TEXT
from cataloom.plans.models.memory import compute_model_sizes
from cataloom.session import new_scratch_path
from cataloom.sources.store import open_catalog
from cataloom.tables import (
    CALC_TABLES,
    COLUMNS,
    FILES,
    MEASURES,
    METADATA,
    QUERIES,
    RELATIONSHIPS,
    STATISTICS,
    SUCCESS,
    TABLES,
)

SEARCH_TERMS = ("margin", "unit cost", "net_amount", "größe", "sql-main.corp.example")


def model_overview(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return one row per registered file with its distinct object counts by kind and its memory usage."""
    catalog = open_catalog(spark, catalog_dir)
    tables = catalog.read(TABLES)
    count_specs = {
        "table_count": (tables, "table_name"),
        "calculated_count": (tables.filter("is_calculated_table"), "table_name"),
        "column_count": (catalog.read(COLUMNS), "table_name, column_name"),
        "measure_count": (catalog.read(MEASURES), "measure_name"),
        "query_count": (catalog.read(QUERIES), "table_name"),
        "relationship_count": (
            catalog.read(RELATIONSHIPS),
            "from_table, from_column, to_table, to_column",
        ),
    }
    objects = union_all(
        df.selectExpr("file_id", f"{kind} AS kind", f"array({key_columns}) AS names")
        for kind, (df, key_columns) in enumerate(count_specs.values())
    )
    count_exprs = (
        F.expr(f"count_if(kind = {kind}) AS {name}")
        for kind, name in enumerate(count_specs)
    )
    return (
        catalog.read(FILES)
        .select("file_id", "file_path", "status")
        .join(
            objects.distinct().groupBy("file_id").agg(*count_exprs), "file_id", "left"
        )
        .fillna(0, list(count_specs))
        .join(compute_model_sizes(catalog.read(STATISTICS)), "file_id", "left")
    )


def export_model_documents(
    spark: SparkSession, catalog_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a data dictionary of each file's tables, columns and measures as JSON Lines.

    Measures without a listed home table appear as `loose_measures`. Each document is a single row, so
    a task only has to hold one file's distinct names in memory at a time.
    """
    catalog = open_catalog(spark, catalog_dir)
    names = union_all(
        [
            catalog.read(TABLES).selectExpr(
                "file_id", "table_name", "true AS is_listed"
            ),
            catalog.read(COLUMNS).select("file_id", "table_name", "column_name"),
            catalog.read(MEASURES).select("file_id", "table_name", "measure_name"),
        ]
    )
    tables = names.groupBy("file_id", "table_name").agg(
        F.expr("count(is_listed) > 0 AS is_listed"),
        F.expr("sort_array(collect_set(column_name)) AS column_names"),
        F.expr("sort_array(collect_set(measure_name)) AS measure_names"),
    )
    models = tables.groupBy("file_id").agg(
        F.expr(
            "collect_list(struct(table_name, column_names, measure_names)) FILTER (WHERE is_listed) AS listed"
        ),
        F.expr("collect_list(measure_names) FILTER (WHERE NOT is_listed) AS loose"),
    )
    documents = (
        catalog.read(FILES)
        .join(models, "file_id", "left")
        .selectExpr(
            "file_id",
            "file_path",
            "coalesce(sort_array(listed), array()) AS model_tables",
            "coalesce(sort_array(array_distinct(flatten(loose))), array()) AS loose_measures",
        )
    )
    output_path = (
        f"{output_dir or new_scratch_path(spark, 'documents')}/model_documents"
    )
    documents.write.json(output_path)
    return spark.read.schema(documents.schema).json(output_path)


def search_catalog(
    spark: SparkSession, catalog_dir: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Find columns, measures, calculated tables and queries whose name or expression contains a term, ignoring case."""
    catalog = open_catalog(spark, catalog_dir)
    search_targets = {
        "column": (COLUMNS, "column_name", "string(NULL)"),
        "measure": (MEASURES, "measure_name", "expression"),
        "calc_table": (CALC_TABLES, "table_name", "expression"),
        "query": (QUERIES, "table_name", "expression"),
    }
    objects = union_all(
        catalog.read(table).selectExpr(
            f"'{kind}' AS kind",
            f"{table.id_column} AS object_id",
            "file_id",
            f"{name_column} AS name",
            f"lower({name_column}) AS name_text",
            f"lower({code_sql}) AS code_text",
        )
        for kind, (table, name_column, code_sql) in search_targets.items()
    )
    normalized_terms = F.lit(sorted({term.lower() for term in terms})).cast(
        "array<string>"
    )
    matches = (
        objects.withColumn("term", F.explode(normalized_terms))
        .selectExpr(
            "*",
            "contains(name_text, term) IS TRUE AS in_name",
            "contains(code_text, term) IS TRUE AS in_expression",
        )
        .filter("in_name OR in_expression")
    )
    return lookup_join(matches, catalog.read(FILES), ["file_id"]).select(
        "term",
        "kind",
        "object_id",
        "file_id",
        "file_path",
        "name",
        "in_name",
        "in_expression",
    )


def metadata_adoption(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Count loaded files by authoring version and culture, with subtotals for each and a grand total."""
    catalog = open_catalog(spark, catalog_dir)

    def get_latest_setting(key: str) -> Column:
        latest_value_sql = (
            f"max_by(metadata_value, metadata_id) FILTER (WHERE metadata_key = '{key}')"
        )
        return F.nullif(F.expr(latest_value_sql), F.lit(NONE_TEXT))

    settings = (
        catalog.read(METADATA)
        .filter("metadata_key IN ('AuthoringVersion', 'Culture')")
        .groupBy("file_id")
        .agg(
            get_latest_setting("AuthoringVersion").alias("authoring_version"),
            F.lower(get_latest_setting("Culture")).alias("culture"),
        )
    )
    loaded_files = (
        catalog.read(FILES).filter(F.col("status") == SUCCESS).select("file_id")
    )
    # Add a placeholder so that empty input still yields a grand total. Its null file_id is not counted.
    placeholder_row = spark.sql("SELECT bigint(NULL) AS file_id")
    grouping_level = F.expr(
        "elt(int(grouping_id()) + 1, 'both', 'version', 'culture', 'all') AS level"
    )
    return (
        union_all([loaded_files.join(settings, "file_id", "left"), placeholder_row])
        .cube("authoring_version", "culture")
        .agg(grouping_level, F.count("file_id").alias("files"))
        .filter("files > 0 OR level = 'all'")
        .select("level", "authoring_version", "culture", "files")
    )


def measure_documentation(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Report description and format string coverage of visible measures by department.

    A file's department is the second folder of its path.
    """
    catalog = open_catalog(spark, catalog_dir)
    measure_flags = catalog.read(MEASURES).select(
        *("file_id", "measure_name", "measure_id", "is_hidden"),
        has_content("description").alias("described"),
        has_content("format_string").alias("formatted"),
    )
    counts_by_file = (
        first_per_key(measure_flags, ["file_id", "measure_name"], ["measure_id"])
        .filter("is_hidden IS NOT TRUE")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("visible"),
            *(F.count_if(name).alias(name) for name in ("described", "formatted")),
        )
    )
    department = F.expr(
        "if(regexp_count(file_path, '/') >= 3, split_part(file_path, '/', 3), NULL) AS department"
    )
    totals = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("visible", "described", "formatted")
    )
    return (
        catalog.read(FILES)
        .join(counts_by_file, "file_id", "left")
        .groupBy(department)
        .agg(F.count("*").alias("files"), *totals)
        .withColumn("described_share", F.try_divide("described", "visible"))
    )
