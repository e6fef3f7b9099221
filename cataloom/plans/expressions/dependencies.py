"""Transitive dependencies between measures. Names are matched case-insensitively within each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.text import lowercase_columns
from cataloom.operators.groups import lookup_join
from cataloom.operators.traversal import find_reachable_nodes
from cataloom.plans.expressions.formulas import mentions
from cataloom.session import checkpoint
from cataloom.sources.store import TableStore, open_catalog
from cataloom.tables import COLUMNS, MEASURES


def get_measure_references(catalog: TableStore) -> DataFrame:
    """Return one row per reference in a measure. `is_measure` flags unqualified names that match a measure."""
    measures = catalog.read(MEASURES).select(
        "file_id", *lowercase_columns("table_name", "measure_name"), "expression"
    )
    measure_names = measures.selectExpr(
        "file_id", "measure_name AS ref_name", "true AS is_known"
    ).distinct()
    return lookup_join(
        mentions(measures), measure_names, ["file_id", "ref_name"]
    ).selectExpr(
        "* EXCEPT (is_known)",
        "ref_table IS NULL AND is_known IS NOT NULL AS is_measure",
    )


def measure_dependencies(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return all direct and transitive dependencies between measures, flagging circular ones.

    `hops` is the length of the shortest dependency path. A measure in a cycle also depends on itself.
    """
    measure_refs = get_measure_references(open_catalog(spark, catalog_dir)).filter(
        "is_measure"
    )
    direct_deps = checkpoint(
        measure_refs.select("file_id", "measure_name", "ref_name").distinct()
    )
    start_nodes = direct_deps.toDF("file_id", "measure_name", "node")
    edges = direct_deps.toDF("file_id", "node", "next_node")
    all_deps = find_reachable_nodes(start_nodes, edges, ["measure_name"]).selectExpr(
        "file_id", "measure_name", "node AS depends_on", "hops + 1 AS hops"
    )
    # A pair of measures has at most one row per direction, and has both only if they share a cycle.
    pair_window = "PARTITION BY file_id, least(measure_name, depends_on), greatest(measure_name, depends_on)"
    return all_deps.selectExpr(
        "*",
        f"measure_name = depends_on OR count(*) OVER ({pair_window}) = 2 AS is_circular",
    )


def column_impact(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Count the measures that would break, directly or transitively, if a column were removed.

    An unqualified name that matches no measure resolves to a column in the referencing measure's table.
    """
    catalog = open_catalog(spark, catalog_dir)
    column_key = ["file_id", "table_name", "column_name"]
    refs = checkpoint(get_measure_references(catalog))
    downstream_edges = refs.filter("is_measure").selectExpr(
        "file_id", "ref_name AS node", "measure_name AS next_node"
    )
    column_refs = refs.filter("NOT is_measure").selectExpr(
        "file_id",
        "coalesce(ref_table, table_name) AS table_name",
        "ref_name AS column_name",
        "measure_name AS node",
    )
    columns = (
        catalog.read(COLUMNS)
        .select("file_id", *lowercase_columns("table_name", "column_name"))
        .distinct()
    )
    return (
        find_reachable_nodes(
            lookup_join(column_refs, columns, column_key, "semi"),
            downstream_edges,
            origin=column_key[1:],
        )
        .groupBy(*column_key)
        .agg(
            F.expr("count_if(hops = 0) AS direct_measures"),
            F.count("*").alias("affected_measures"),
            F.expr("max(hops) + 1 AS max_hops"),
        )
    )
