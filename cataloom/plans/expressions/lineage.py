"""Column-level lineage from model columns, through their query steps, to external source columns.

The traversal runs upstream from each query's result, tracking the column name as a label. Each step maps
output column names to input names (see `operators.column_moves`). A path that reaches unsupported code
ends as unknown, so source columns are never guessed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.operators.column_moves import call_moves
from cataloom.operators.groups import lookup_join, union_all
from cataloom.operators.steps import UNKNOWN, parse_queries
from cataloom.operators.traversal import find_reachable_nodes
from cataloom.plans.expressions.sources import resolve_targets
from cataloom.session import checkpoint
from cataloom.sources.parquet import read_table
from cataloom.sources.store import open_catalog
from cataloom.tables import COLUMNS, PARAMETERS, QUERIES

# Expression nodes start with a query ID. Other node types are identified by their first character:
# ~ model table (lowercase name), = queries with a given name, $ reached source, # no input column.
_TERMINAL_NODE_SQL = f"""CASE kind WHEN 'drop' THEN NULL WHEN 'constant' THEN '#' WHEN 'source' THEN '$' || node
                     WHEN 'unknown' THEN '{UNKNOWN}' WHEN 'join' THEN '{UNKNOWN}' ELSE next_node END"""

_DERIVATION_SQL = f"""
    CASE WHEN node = '{UNKNOWN}' THEN 'unknown'
         WHEN node = '#' OR is_computed THEN 'computed'
         WHEN connector IS NULL THEN 'entered'
         WHEN label = column_name THEN 'copied'
         ELSE 'renamed' END AS derivation
"""


def column_source_lineage(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Trace each model column to its possible source columns, or report why it has none.

    Returns one row per lineage endpoint of each column. At a source, `derivation` is copied, renamed,
    computed, or entered if the source uses no connector. At other endpoints it is computed (no input column)
    or unknown (unsupported code). A column with no endpoint is either untraced, because a step drops it
    or the queries are circular, or no_query, as in a calculated table.
    """
    catalog = open_catalog(spark, catalog_dir)
    return trace_columns(*map(catalog.read, (COLUMNS, QUERIES, PARAMETERS)))


def shaped_column_lineage(
    spark: SparkSession, data_dir: str, prefix: str = "shaped_"
) -> DataFrame:
    """Trace column lineage for models outside the catalog, given as plain tables of columns, queries and parameters."""
    tables = (
        replace(table, name=table.name.replace("catalog_", prefix))
        for table in (COLUMNS, QUERIES, PARAMETERS)
    )
    return trace_columns(*(read_table(spark, data_dir, table) for table in tables))


def trace_columns(
    columns: DataFrame, queries: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Compute `column_source_lineage` from DataFrames. A table maps to all queries with its name, ignoring case."""
    query_results, expressions = parse_queries(queries)
    entry_edges = query_results.selectExpr(
        "file_id",
        "explode(array('=' || table_name, '~' || lower(table_name))) AS node",
        "node AS next_node",
    )
    entry_nodes = entry_edges.selectExpr(
        "file_id", "node", "true AS has_query"
    ).distinct()
    step_edges = _resolve_merge_expansions(
        checkpoint(_build_edges(expressions, entry_nodes))
    )
    edges = step_edges.withColumns(
        {
            "next_node": F.expr(_TERMINAL_NODE_SQL),
            "is_computed": F.when(F.col("kind") == "computed", True),
        }
    )

    column_key = ["column_id", "file_id", "table_name", "column_name"]
    start_nodes = columns.selectExpr(
        *column_key, "'~' || lower(table_name) AS node", "column_name AS label"
    )
    reachable = find_reachable_nodes(
        start_nodes,
        union_all([edges, entry_edges]),
        ["column_id", "column_name"],
        marks=["is_computed", "item"],
    )
    sources = expressions.filter("form = 'source'").selectExpr(
        "file_id",
        "'$' || node AS node",
        "table_name AS source_query",
        "connector",
        "given",
        "is_text",
    )
    terminal_nodes = lookup_join(
        reachable.filter(f"left(node, 1) IN ('$', '#', '{UNKNOWN}')"),
        resolve_targets(sources, parameters),
        ["file_id", "node"],
    )
    lineage = terminal_nodes.selectExpr(
        *("column_id", _DERIVATION_SQL, "source_query", "connector", "target"),
        "if(source_query IS NULL, NULL, item) AS source_item",
        "if(source_query IS NULL, NULL, label) AS source_column",
    )
    return (
        lookup_join(start_nodes, entry_nodes, ["file_id", "node"])
        .join(lineage.distinct(), "column_id", "left")
        .withColumn(
            "derivation",
            F.expr("coalesce(derivation, if(has_query, 'untraced', 'no_query'))"),
        )
        .select(*column_key, *lineage.columns[1:])
    )


def _build_edges(expressions: DataFrame, entry_nodes: DataFrame) -> DataFrame:
    """Build lineage edges for all expressions. A name resolves to an earlier step, or else to another `query`."""
    non_calls = expressions.filter("NOT form <=> 'call'").withColumn(
        "next_node", F.expr("coalesce(step, '=' || name)")
    )
    kind_sql = """CASE WHEN form = 'source' THEN form WHEN step IS NOT NULL THEN 'copy'
                   WHEN form = 'name' AND has_query THEN 'query' ELSE 'unknown' END AS kind"""
    non_call_edges = lookup_join(
        non_calls,
        entry_nodes.withColumnRenamed("node", "next_node"),
        ["file_id", "next_node"],
    )
    return union_all(
        [
            call_moves(expressions.filter("form = 'call'")),
            non_call_edges.selectExpr(
                "file_id", "query_id", "node", "next_node", "item", kind_sql
            ),
        ]
    )


def _resolve_merge_expansions(edges: DataFrame) -> DataFrame:
    """Replace each `expand` edge with edges to the new column's origin.

    The expanded column is traced within its query along copy edges only. If it reaches a merge, the new
    column is a copy from the merged table; otherwise it is computed from the node where the trace ends.
    A trace that reaches another unresolved expansion is deferred to the next iteration.
    """
    # Node prefixes: < end of the copy chain, > merged table, * unresolved expansion.
    next_node_sql = """CASE WHEN kind = 'drop' THEN NULL WHEN kind = 'join' THEN '>' || next_node WHEN kind = 'expand' THEN '*'
                     WHEN kind != 'copy' THEN '<' || node WHEN next_node = '?' THEN '<?' ELSE next_node END"""
    expansion_key = ["file_id", "query_id", "opened_at", "opened_as"]
    while not (pending := edges.filter("kind = 'expand'")).isEmpty():
        start_nodes = pending.selectExpr(
            *(
                "file_id",
                "query_id",
                "wanted",
                "node AS opened_at",
                "label AS opened_as",
            ),
            "next_node AS node",
            "next_label AS label",
        )
        traversal_edges = lookup_join(
            edges, pending.select("query_id").distinct(), ["query_id"], "semi"
        ).selectExpr(
            *("query_id", "node", "label", "item"),
            f"{next_node_sql} AS next_node",
            "if(kind = 'copy', next_label, NULL) AS next_label",
        )
        reachable = find_reachable_nodes(
            start_nodes,
            traversal_edges,
            ["file_id", "opened_at", "opened_as", "wanted"],
            ["query_id"],
            ["item"],
        )
        terminal_nodes = checkpoint(
            reachable.filter(f"left(node, 1) IN ('<', '>', '*', '{UNKNOWN}')")
        )
        deferred = terminal_nodes.filter("node = '*'").select(*expansion_key)
        resolved = terminal_nodes.join(deferred, expansion_key, "anti").selectExpr(
            *("file_id", "query_id", "item", "opened_at AS node", "opened_as AS label"),
            "if(startswith(node, '>'), 'copy', 'computed') AS kind",
            "ltrim('<>', node) AS next_node",
            "if(startswith(node, '>'), wanted, label) AS next_label",
        )
        edge_key = ["file_id", "query_id", "node", "label"]
        edges = checkpoint(
            union_all(
                [
                    edges.filter("kind != 'expand'"),
                    resolved,
                    pending.join(deferred.toDF(*edge_key), edge_key, "semi"),
                ]
            )
        )
    return edges
