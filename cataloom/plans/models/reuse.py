"""Reports on models, tables and columns that are duplicated across files and could share one definition."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.fingerprints import fingerprint, set_fingerprint
from cataloom.functions.text import normalize_name, lowercase_columns
from cataloom.operators.groups import lookup_join, union_all, with_group_totals
from cataloom.operators.similarity import (
    find_similar_pairs,
    deduplicate_sets,
    cluster_similar_sets,
)
from cataloom.session import checkpoint
from cataloom.sources.store import open_catalog
from cataloom.tables import COLUMNS, FILES, MEASURES, RELATIONSHIPS, TABLES

SIMILARITY_THRESHOLD = Fraction(4, 5)

# HyperLogLog sketches with 2**14 buckets count small sets exactly and large ones to within about 1%.
HLL_LG_CONFIG_K = 14

_STRUCTURE_COLUMNS = {
    COLUMNS: ("table_name", "column_name", "data_type"),
    MEASURES: ("measure_name", "expression"),
    RELATIONSHIPS: ("from_table", "from_column", "to_table", "to_column"),
}


def identical_models(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Group registered files with identical columns, measures and relationships, regardless of file hash.

    Each group is identified by its smallest file ID. Reducing each model to one fingerprint avoids
    pairwise comparisons.
    """
    catalog = open_catalog(spark, catalog_dir)
    object_fingerprints = union_all(
        catalog.read(table).withColumns(
            {"is_column": F.lit(table is COLUMNS), "part": fingerprint(*column_names)}
        )
        for table, column_names in _STRUCTURE_COLUMNS.items()
    )
    model_fingerprints = (
        object_fingerprints.select("file_id", "is_column", "part.*")
        .distinct()
        .groupBy("file_id")
        .agg(
            set_fingerprint(F.struct("low", "high")).alias("structure"),
            F.bool_or("is_column").alias("has_columns"),
        )
        .filter("has_columns")
    )
    files = checkpoint(
        model_fingerprints.join(catalog.read(FILES), "file_id").select(
            "file_id", "structure", "file_hash"
        )
    )
    grouped = with_group_totals(
        files,
        ["structure"],
        F.min("file_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("file_hash").alias("distinct_hashes"),
    )
    return grouped.filter("group_size > 1").drop("structure", "file_hash")


def repeated_tables(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find tables that multiple files load with the same name and columns, ignoring case.

    Column sets are compared by fingerprint, and column names are collected from only one file per group.
    """
    catalog = open_catalog(spark, catalog_dir)
    table_keys = ["file_id", "table_name"]
    columns = (
        catalog.read(COLUMNS)
        .select("file_id", *lowercase_columns("table_name", "column_name"))
        .distinct()
    )
    table_metadata = (
        catalog.read(TABLES)
        .groupBy("file_id", *lowercase_columns("table_name"))
        .agg(
            F.bool_or("is_calculated_table").alias("is_calculated"),
            F.max("table_row_count").alias("row_count"),
        )
    )
    duplicate_tables = (
        columns.groupBy(*table_keys)
        .agg(set_fingerprint(fingerprint("column_name")).alias("shape"))
        .join(table_metadata, table_keys, "left")
        .filter("is_calculated IS NOT TRUE")
        .groupBy("table_name", "shape")
        .agg(
            F.min("file_id").alias("file_id"),
            F.count("*").alias("files"),
            F.max("row_count").alias("max_row_count"),
        )
        .filter("files > 1")
    )
    return (
        lookup_join(columns, duplicate_tables, table_keys, "inner")
        .groupBy(*table_keys, "files", "max_row_count")
        .agg(F.sort_array(F.collect_list("column_name")).alias("column_names"))
        .selectExpr(
            "table_name",
            "file_id AS first_file_id",
            "column_names",
            "files",
            "max_row_count",
        )
    )


def column_type_conflicts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find column names with more than one data type across the catalog, and flag the most common type.

    Name matching ignores case, spaces and underscores. `share` is the fraction of columns with that
    name that have the given type.
    """
    type_counts = checkpoint(
        open_catalog(spark, catalog_dir)
        .read(COLUMNS)
        .filter("data_type IS NOT NULL")
        .select("file_id", "table_name", "column_name", "data_type")
        .distinct()
        .groupBy(normalize_name("column_name").alias("name_key"), "data_type")
        .agg(
            F.count("*").alias("column_count"),
            F.count_distinct("file_id").alias("files"),
        )
    )
    total = F.sum("column_count").alias("total")
    most_common_type = F.expr(
        "min_by(data_type, struct(-column_count, data_type)) AS usual"
    )
    return (
        with_group_totals(type_counts, ["name_key"], total, most_common_type)
        .filter("column_count < total")
        .selectExpr(
            *type_counts.columns,
            "column_count / total AS share",
            "data_type = usual AS is_usual",
        )
    )


def approx_common_columns(
    spark: SparkSession, catalog_dir: str, min_share: float = 0.05
) -> DataFrame:
    """Find column names present in at least `min_share` of all models, with approximate file counts.

    Only sketches are shuffled. The cutoff is 10% below `min_share`, a margin many times the sketch
    error, to avoid false negatives.
    """
    columns = open_catalog(spark, catalog_dir).read(COLUMNS)
    total_files = columns.agg(F.count_distinct("file_id")).scalar()
    return (
        columns.groupBy(normalize_name("column_name").alias("name_key"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("file_id", HLL_LG_CONFIG_K)).alias(
                "approx_files"
            )
        )
        .withColumn("total_files", total_files)
        .filter(F.col("approx_files") >= F.col("total_files") * (min_share * 0.9))
        .withColumn("approx_files", F.least("approx_files", "total_files"))
    )


def _read_column_sets(spark: SparkSession, catalog_dir: str) -> DataFrame:
    columns = open_catalog(spark, catalog_dir).read(COLUMNS)
    return columns.selectExpr(
        "file_id AS set_id", "xxhash64(lower(table_name), lower(column_name)) AS member"
    )


def similar_models(
    spark: SparkSession, catalog_dir: str, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find all model pairs whose column sets differ but have a Jaccard similarity of at least `threshold`.

    Files with identical column sets are represented by the one with the smallest ID.
    """
    _, members = deduplicate_sets(_read_column_sets(spark, catalog_dir))
    return find_similar_pairs(members, threshold).selectExpr(
        "a AS file_id_a",
        "b AS file_id_b",
        "shared AS shared_columns",
        "combined AS all_columns",
        "shared / combined AS similarity",
    )


def model_families(
    spark: SparkSession, catalog_dir: str, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster files into families by transitively linking column sets with Jaccard similarity of at least `threshold`.

    `variants` is the number of distinct column sets in a family.
    """
    canonical_ids, members = deduplicate_sets(_read_column_sets(spark, catalog_dir))
    roots = cluster_similar_sets(members, threshold).withColumnRenamed(
        "node", "original"
    )
    files = checkpoint(
        lookup_join(canonical_ids, roots, ["original"]).selectExpr(
            "set_id AS file_id",
            "coalesce(root, original) AS family_id",
            "set_id = original AS is_original",
        )
    )
    family_size = F.count("*").alias("family_size")
    variant_count = F.count_if("is_original").alias("variants")
    return with_group_totals(files, ["family_id"], family_size, variant_count).drop(
        "is_original"
    )
