"""Data sources and dependencies of queries. Names are matched case-sensitively within each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.query_code import (
    CASE_INSENSITIVE_CONNECTOR,
    parse_connector_call,
    extract_connector_calls,
    extract_leading_string,
    names,
    token_value,
)
from cataloom.operators.groups import first_per_key, lookup_join
from cataloom.operators.traversal import find_reachable_nodes
from cataloom.plans.models.memory import compute_column_sizes, total_bytes
from cataloom.sources.store import open_catalog
from cataloom.tables import PARAMETERS, QUERIES, STATISTICS, TABLES

_PARAMETER_KEY = ("file_id", "parameter_name")


def source_calls(queries: DataFrame, parameters: DataFrame) -> DataFrame:
    """Explode `expression` into one row per connector call, replacing it with `connector` and `target`.

    The target is the call's string literal or parameter value, or null if it is computed.
    """
    passthrough_columns = [name for name in queries.columns if name != "expression"]
    argument = F.col("argument")
    calls = (
        queries.select(
            *passthrough_columns,
            F.explode(extract_connector_calls("expression")).alias("call"),
        )
        .select(*passthrough_columns, *parse_connector_call("call"))
        .select(
            *passthrough_columns,
            "connector",
            token_value(argument).alias("given"),
            argument.startswith('"').alias("is_text"),
        )
    )
    return resolve_targets(calls, parameters)


def resolve_targets(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """Resolve each connector's `target` from `given`, which is a literal if `is_text` and otherwise a parameter name."""
    passthrough_columns = [
        name for name in calls.columns if name not in ("given", "is_text")
    ]
    keyed_calls = calls.withColumn("parameter_name", F.expr("if(is_text, NULL, given)"))
    parameter_values = parameters.select(
        *_PARAMETER_KEY,
        "parameter_id",
        extract_leading_string("expression").alias("setting"),
    )
    target = F.expr("if(is_text, given, setting)")
    return lookup_join(
        keyed_calls,
        first_per_key(parameter_values, _PARAMETER_KEY, ["parameter_id"]),
        _PARAMETER_KEY,
    ).select(
        *passthrough_columns,
        F.when(F.col("connector") == CASE_INSENSITIVE_CONNECTOR, F.lower(target))
        .otherwise(target)
        .alias("target"),
    )


def _extract_identifiers(queries: DataFrame, output_column: str) -> DataFrame:
    tokens = queries.select(
        "file_id", "table_name", F.explode(names("expression")).alias("token")
    )
    return tokens.select(
        "file_id", "table_name", token_value(F.col("token")).alias(output_column)
    )


def data_sources(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """List the servers, feeds and files that each query reads directly, with parameters resolved.

    `connector` is the called function. `target` is its first argument, or null if that argument is
    computed.
    """
    catalog = open_catalog(spark, catalog_dir)
    return (
        source_calls(catalog.read(QUERIES), catalog.read(PARAMETERS))
        .groupBy("query_id", "connector", "target", "file_id", "table_name")
        .agg(F.count("*").alias("calls"))
    )


def parameter_usage(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """List each parameter with its string value, if any, and the queries that reference it."""
    catalog = open_catalog(spark, catalog_dir)
    parameters = catalog.read(PARAMETERS)
    identifiers = _extract_identifiers(catalog.read(QUERIES), "parameter_name")
    referencing_queries = (
        lookup_join(
            identifiers,
            parameters.select(*_PARAMETER_KEY).distinct(),
            _PARAMETER_KEY,
            "semi",
        )
        .groupBy(*_PARAMETER_KEY)
        .agg(F.sort_array(F.collect_set("table_name")).alias("users"))
    )
    return lookup_join(parameters, referencing_queries, _PARAMETER_KEY).select(
        "parameter_id",
        *_PARAMETER_KEY,
        extract_leading_string("expression").alias("text_value"),
        F.expr("coalesce(users, array()) AS used_by"),
        F.isnotnull("users").alias("is_used"),
    )


def _find_query_dependencies(queries: DataFrame) -> DataFrame:
    """Pair each query's `table_name` with every query (`base`) that it references in the same file."""
    query_names = queries.selectExpr("file_id", "table_name AS base").distinct()
    return lookup_join(
        _extract_identifiers(queries, "base"), query_names, ["file_id", "base"], "semi"
    )


def query_source_lineage(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """List the external sources that each query reads, directly or through upstream queries.

    `hops` counts the upstream queries on the shortest path, and is 0 for a source read directly.
    """
    catalog = open_catalog(spark, catalog_dir)
    queries = catalog.read(QUERIES)
    direct_sources = source_calls(queries, catalog.read(PARAMETERS)).withColumnRenamed(
        "table_name", "node"
    )
    downstream_edges = _find_query_dependencies(queries).selectExpr(
        "file_id", "base AS node", "table_name AS next_node"
    )
    reachable = find_reachable_nodes(
        direct_sources, downstream_edges, ["connector", "target"]
    )
    return reachable.selectExpr(
        "file_id", "node AS table_name", "connector", "target", "hops"
    )


def source_impact(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Summarize the files, queries and model memory that would stop refreshing if an external source moved.

    `direct_queries` counts queries that reference the source and would need editing. `affected_queries`
    adds their downstream queries, and `model_bytes` is the size of all the tables they load. Queries match
    tables by name, ignoring case, and each table is counted once even if several queries load it.
    """
    table_key = ["file_id", F.lower("table_name").alias("loads")]
    column_sizes = compute_column_sizes(
        open_catalog(spark, catalog_dir).read(STATISTICS)
    )
    table_sizes = column_sizes.groupBy(*table_key).agg(
        total_bytes("size_bytes").alias("size_bytes")
    )
    query_counts = (
        query_source_lineage(spark, catalog_dir)
        .groupBy("connector", "target", *table_key)
        .agg(F.expr("count_if(hops = 0) AS direct"), F.count("*").alias("affected"))
    )
    return (
        lookup_join(query_counts, table_sizes, ["file_id", "loads"])
        .groupBy("connector", "target")
        .agg(
            F.count_distinct("file_id").alias("files"),
            F.sum("direct").alias("direct_queries"),
            F.sum("affected").alias("affected_queries"),
            total_bytes("size_bytes").alias("model_bytes"),
        )
    )


def unused_queries(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find queries that load no table and are not a direct or transitive dependency of a loaded table.

    To avoid false positives, query and table names are matched case-insensitively, and files that list
    no tables are excluded.
    """
    catalog = open_catalog(spark, catalog_dir)
    queries = catalog.read(QUERIES)
    tables = (
        catalog.read(TABLES)
        .selectExpr("file_id", "lower(table_name) AS loads")
        .distinct()
    )
    query_nodes = queries.selectExpr(
        "query_id", "file_id", "table_name AS node", "lower(table_name) AS loads"
    )
    upstream_edges = _find_query_dependencies(queries).selectExpr(
        "file_id", "table_name AS node", "base AS next_node"
    )
    used_nodes = find_reachable_nodes(
        lookup_join(query_nodes, tables, ["file_id", "loads"], "semi"), upstream_edges
    )
    unused_nodes = lookup_join(query_nodes, used_nodes, ["file_id", "node"], "anti")
    return lookup_join(
        unused_nodes, tables.select("file_id").distinct(), ["file_id"], "semi"
    ).selectExpr("query_id", "file_id", "node AS table_name")
